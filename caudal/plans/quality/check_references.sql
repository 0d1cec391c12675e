SELECT 'fact_transacciones' AS table_name, 'customer_id' AS column_name, row_id, customer_id AS observed
FROM fact_transacciones ANTI JOIN dim_clientes USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'fact_transacciones', 'branch_id', row_id, branch_id
FROM fact_transacciones ANTI JOIN dim_sucursales USING (branch_id) WHERE branch_id IS NOT NULL
UNION ALL
SELECT 'fact_cartera_creditos', 'customer_id', row_id, customer_id
FROM fact_cartera_creditos ANTI JOIN dim_clientes USING (customer_id) WHERE customer_id IS NOT NULL
