WITH borrowers AS (
    SELECT customer_id, segment, kyc_status, relationship_manager FROM dim_clientes
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), loans AS (
    SELECT *, if(NOT isnan(outstanding_balance), outstanding_balance, 0) AS owed
    FROM fact_cartera_creditos LEFT JOIN borrowers USING (customer_id)
    WHERE days_past_due >= 0
), asked (question, value_1, value_2, owed, days_past_due) AS (
    SELECT 'total', NULL::VARCHAR, NULL::VARCHAR, 0::DOUBLE, NULL::BIGINT
    UNION ALL SELECT 'total', NULL, NULL, owed, days_past_due FROM loans
    UNION ALL SELECT 'by_manager', relationship_manager, NULL, owed, days_past_due FROM loans
    UNION ALL SELECT 'by_market', country_code, segment, owed, days_past_due FROM loans
    UNION ALL SELECT 'expired_kyc', product_type, year(disbursement_date)::VARCHAR, owed, days_past_due FROM loans
    WHERE kyc_status = 'Vencido'
)
SELECT question, value_1, value_2, count(days_past_due) AS loans, sum(owed) AS balance,
    coalesce(sum(owed) FILTER (days_past_due > 90), 0) / nullif(sum(owed), 0) AS npl_ratio,
    coalesce(sum(owed) FILTER (days_past_due > 30), 0) / nullif(sum(owed), 0) AS mora_ratio
FROM asked
GROUP BY question, value_1, value_2
