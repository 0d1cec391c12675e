SELECT country_code, product_type, count(*) AS loans, sum(owed) AS balance,
    coalesce(sum(owed) FILTER (days_past_due > 90), 0) / nullif(sum(owed), 0) AS npl_ratio,
    coalesce(sum(owed) FILTER (days_past_due > 30), 0) / nullif(sum(owed), 0) AS mora_ratio
FROM (SELECT *, if(NOT isnan(outstanding_balance), outstanding_balance, 0) AS owed FROM fact_cartera_creditos)
WHERE days_past_due >= 0
GROUP BY country_code, product_type
