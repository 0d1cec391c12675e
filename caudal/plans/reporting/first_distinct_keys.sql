WITH appearances AS (
    SELECT 'dim_clientes' AS table_name, customer_id, row_id FROM dim_clientes
    UNION ALL
    SELECT 'fact_transacciones', customer_id, row_id FROM fact_transacciones
)
SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY min(row_id)))::INT AS place,
    customer_id, min(row_id) AS first_row_id
FROM appearances
WHERE customer_id IS NOT NULL
GROUP BY table_name, customer_id
QUALIFY place <= 600
