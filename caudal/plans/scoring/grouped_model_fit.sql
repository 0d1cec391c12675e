WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), scored AS (
    SELECT l.*, c.segment, c.credit_score
    FROM fact_cartera_creditos l JOIN customers c USING (customer_id)
    WHERE c.credit_score BETWEEN 300 AND 850
), moments AS (
    SELECT country_code, segment, count(*) AS loans, avg(credit_score) AS mean_x, avg(days_past_due) AS mean_y,
        count(*) * sum(credit_score * credit_score) - sum(credit_score) * sum(credit_score) AS xx,
        count(*) * sum(credit_score * days_past_due) - sum(credit_score) * sum(days_past_due) AS xy,
        count(*) * sum(days_past_due * days_past_due) - sum(days_past_due) * sum(days_past_due) AS yy
    FROM scored
    WHERE days_past_due >= 0
    GROUP BY country_code, segment
)
SELECT country_code, segment, loans, xy / nullif(xx, 0) AS slope, mean_y - slope * mean_x AS intercept,
    slope * xy / nullif(yy, 0) AS r_squared
FROM moments
