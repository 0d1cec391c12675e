SELECT 'dim_clientes' AS table_name, 'country_code' AS column_name, row_id
FROM dim_clientes WHERE country_code IS NULL
UNION ALL
SELECT 'dim_sucursales', 'country_code', row_id FROM dim_sucursales WHERE country_code IS NULL
UNION ALL
SELECT 'fact_transacciones', 'transaction_date', row_id FROM fact_transacciones WHERE transaction_date IS NULL
UNION ALL
SELECT 'fact_cartera_creditos', 'interest_rate', row_id
FROM fact_cartera_creditos WHERE coalesce(isnan(interest_rate), true)
UNION ALL
SELECT 'fact_kpis_diarios', 'yoy_portfolio_growth', row_id
FROM fact_kpis_diarios WHERE coalesce(isnan(yoy_portfolio_growth), true) AND kpi_date >= DATE '2025-01-01'
