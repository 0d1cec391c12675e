WITH keyed AS (
    SELECT 'dim_clientes' AS table_name, row_id, customer_id AS key_value FROM dim_clientes
    UNION ALL SELECT 'dim_sucursales', row_id, branch_id FROM dim_sucursales
    UNION ALL SELECT 'fact_transacciones', row_id, transaction_id FROM fact_transacciones
    UNION ALL SELECT 'fact_cartera_creditos', row_id, loan_id FROM fact_cartera_creditos
    UNION ALL SELECT 'fact_kpis_diarios', row_id, country_code || '|' || kpi_date FROM fact_kpis_diarios
)
SELECT *, count(*) OVER same_key AS copies, min(row_id) OVER same_key AS first_row_id
FROM keyed
WHERE key_value IS NOT NULL
WINDOW same_key AS (PARTITION BY table_name, key_value)
QUALIFY copies > 1
