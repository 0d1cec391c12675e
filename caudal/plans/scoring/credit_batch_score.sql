WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), inputs AS (
    SELECT loan_id, CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score END AS score,
        if(isnan(interest_rate), NULL, interest_rate) AS rate
    FROM fact_cartera_creditos LEFT JOIN customers USING (customer_id)
)
SELECT loan_id, coalesce(score, 620) AS score_used, coalesce(rate, 0.2) AS rate_used,
    score IS NULL OR rate IS NULL AS imputed,
    1 / (1 + exp(-(4 - 0.012::DOUBLE * score_used + 3 * rate_used))) AS probability,
    CASE WHEN probability < 0.03 THEN 'low' WHEN probability < 0.15 THEN 'medium' ELSE 'high' END AS risk_band
FROM inputs
