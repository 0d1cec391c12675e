WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
)
SELECT grouping(segment, risk_profile, kyc_status)::INT AS rolled_up, segment, risk_profile, kyc_status,
    count(*) AS loans, count(DISTINCT customer_id) AS borrowers, sum(owed) AS balance,
    coalesce(sum(owed) FILTER (days_past_due > 90), 0) / nullif(sum(owed), 0) AS npl_ratio,
    coalesce(sum(owed) FILTER (days_past_due > 30), 0) / nullif(sum(owed), 0) AS mora_ratio
FROM (SELECT *, if(NOT isnan(outstanding_balance), outstanding_balance, 0) AS owed FROM fact_cartera_creditos)
LEFT JOIN customers USING (customer_id)
WHERE days_past_due >= 0
GROUP BY CUBE (segment, risk_profile, kyc_status)
HAVING count(*) > 0
