WITH classified AS (
    SELECT country_code, product_type, if(NOT isnan(outstanding_balance), outstanding_balance, 0) AS owed,
        CASE WHEN days_past_due > 90 THEN 'Mayor_90' WHEN days_past_due > 60 THEN '61-90'
             WHEN days_past_due > 30 THEN '31-60' WHEN days_past_due > 0 THEN '1-30'
             WHEN days_past_due = 0 THEN 'Al_Dia' END AS dpd_bucket
    FROM fact_cartera_creditos
    WHERE days_past_due >= 0
), grains AS (
    SELECT 'product' AS grain, * FROM classified
    UNION ALL SELECT 'country', * REPLACE (NULL AS product_type) FROM classified
    UNION ALL SELECT 'total', * REPLACE (NULL AS country_code, NULL AS product_type) FROM classified
)
SELECT grain, country_code, product_type, dpd_bucket, count(*) AS loans, sum(owed) AS balance,
    sum(owed) / nullif(sum(sum(owed)) OVER (PARTITION BY grain, country_code, product_type), 0) AS balance_share
FROM grains
GROUP BY grain, country_code, product_type, dpd_bucket
