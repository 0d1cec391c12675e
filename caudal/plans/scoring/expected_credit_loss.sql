WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), scored AS (
    SELECT l.*, if(credit_score BETWEEN 300 AND 850, credit_score, NULL) AS score,
        if(isnan(interest_rate), NULL, interest_rate) AS rate,
        1 / (1 + exp(-(4 - 0.012::DOUBLE * coalesce(score, 620) + 3 * coalesce(rate, 0.2)))) AS probability
    FROM fact_cartera_creditos l LEFT JOIN customers USING (customer_id)
), losses AS (
    SELECT *, outstanding_balance * if(days_past_due > 90, 1, probability) * CASE lower(trim(product_type))
        WHEN 'consumo' THEN 0.65 WHEN 'hipoteca' THEN 0.20 WHEN 'vehiculo' THEN 0.40 WHEN 'comercial' THEN 0.45
        ELSE 0.80 END AS loss
    FROM scored
    WHERE outstanding_balance > 0 AND NOT isnan(outstanding_balance)
)
SELECT country_code, product_type, count(*) AS loans, sum(outstanding_balance) AS balance,
    coalesce(sum(loss) FILTER (days_past_due > 90), 0) AS defaulted_loss, sum(loss) AS expected_loss,
    expected_loss / balance AS loss_rate
FROM losses
GROUP BY country_code, product_type
