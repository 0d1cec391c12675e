WITH labels AS (
    SELECT 'dim_clientes' AS table_name, 'segment' AS column_name, row_id, segment AS observed,
        ['Retail', 'PYME', 'Corporativo', 'Premium'] AS listed
    FROM dim_clientes
    UNION ALL
    SELECT 'dim_sucursales', 'branch_type', row_id, branch_type,
        ['Sucursal', 'Agencia', 'Corresponsal', 'Digital']
    FROM dim_sucursales
    UNION ALL
    SELECT 'fact_transacciones', 'transaction_type', row_id, transaction_type,
        ['Débito', 'Crédito', 'Transferencia', 'Pago']
    FROM fact_transacciones
    UNION ALL
    SELECT 'fact_transacciones', 'channel', row_id, channel, ['Sucursal', 'App', 'ATM', 'Web', 'Corresponsal']
    FROM fact_transacciones
    UNION ALL
    SELECT 'fact_kpis_diarios', 'country_code', row_id, country_code, (SELECT list(country_code) FROM dim_paises)
    FROM fact_kpis_diarios
), unlisted AS (
    SELECT *, ([label FOR label IN listed IF lower(label) = lower(observed)])[1] AS expected
    FROM labels
    WHERE NOT list_contains(listed, observed)
)
SELECT table_name, column_name, row_id, observed, if(expected IS NULL, 'unknown', 'wrong_case') AS kind, expected
FROM unlisted
