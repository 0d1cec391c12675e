WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), scored AS (
    SELECT l.*, c.segment, c.credit_score
    FROM fact_cartera_creditos l JOIN customers c USING (customer_id)
    WHERE c.credit_score BETWEEN 300 AND 850
), counts AS (
    SELECT grouping(product_type) = 1 AS is_total, product_type, credit_score,
        count(*) FILTER (days_past_due > 90) AS bad, count(*) FILTER (days_past_due <= 90) AS good
    FROM scored
    WHERE days_past_due >= 0
    GROUP BY GROUPING SETS ((product_type, credit_score), (credit_score))
    UNION ALL
    SELECT true, NULL, 0, 0, 0
), steps AS (
    SELECT a.is_total, a.product_type, a.bad, a.good,
        a.bad * sum(b.good * (sign(b.credit_score - a.credit_score) + 1) / 2) AS pairs_won,
        abs(sum(b.bad) FILTER (b.credit_score <= a.credit_score) / nullif(sum(b.bad), 0)
            - sum(b.good) FILTER (b.credit_score <= a.credit_score) / nullif(sum(b.good), 0)) AS distance
    FROM counts a JOIN counts b ON a.is_total = b.is_total AND a.product_type IS NOT DISTINCT FROM b.product_type
    GROUP BY a.is_total, a.product_type, a.credit_score, a.bad, a.good
)
SELECT is_total, product_type, sum(bad + good)::BIGINT AS loans, sum(bad)::BIGINT AS defaults,
    sum(pairs_won) / nullif(sum(bad) * sum(good), 0) AS auc, max(distance) AS ks
FROM steps
GROUP BY is_total, product_type
