SELECT 'dim_clientes' AS table_name, count(*) AS row_count FROM dim_clientes
UNION ALL SELECT 'dim_sucursales', count(*) FROM dim_sucursales
UNION ALL SELECT 'fact_transacciones', count(*) FROM fact_transacciones
UNION ALL SELECT 'fact_cartera_creditos', count(*) FROM fact_cartera_creditos
UNION ALL SELECT 'fact_kpis_diarios', count(*) FROM fact_kpis_diarios
