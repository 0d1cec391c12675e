WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), scored AS (
    SELECT l.*, if(credit_score BETWEEN 300 AND 850, credit_score, NULL) AS score,
        if(isnan(interest_rate), NULL, interest_rate) AS rate,
        1 / (1 + exp(-(4 - 0.012::DOUBLE * coalesce(score, 620) + 3 * coalesce(rate, 0.2)))) AS probability
    FROM fact_cartera_creditos l LEFT JOIN customers USING (customer_id)
)
SELECT CASE WHEN probability < 0.03 THEN 'low' WHEN probability < 0.15 THEN 'medium' ELSE 'high' END AS risk_band,
    score IS NULL OR rate IS NULL AS imputed, count(*) AS loans, count(*) FILTER (days_past_due > 90) AS defaults,
    avg(probability) AS predicted_rate, defaults / loans AS observed_rate,
    avg(if(days_past_due > 90, 1 - probability, probability) ** 2) AS brier
FROM scored
WHERE days_past_due >= 0
GROUP BY risk_band, imputed
