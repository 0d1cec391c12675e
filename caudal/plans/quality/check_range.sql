SELECT 'dim_clientes' AS table_name, 'credit_score' AS column_name, row_id, credit_score::DOUBLE AS observed
FROM dim_clientes WHERE credit_score NOT BETWEEN 300 AND 850
UNION ALL
SELECT 'fact_transacciones', 'amount', row_id, amount FROM fact_transacciones WHERE amount < 0
UNION ALL
SELECT 'fact_cartera_creditos', 'days_past_due', row_id, days_past_due
FROM fact_cartera_creditos WHERE days_past_due < 0
UNION ALL
SELECT 'fact_kpis_diarios', 'npl_ratio', row_id, npl_ratio
FROM fact_kpis_diarios WHERE npl_ratio NOT BETWEEN 0 AND 1 AND NOT isnan(npl_ratio)
