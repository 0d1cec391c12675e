WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), in_force AS (
    SELECT * FROM permisos_acceso
    WHERE valid_from <= DATE '2026-04-30' AND coalesce(valid_to >= DATE '2026-04-30', true)
)
SELECT t.row_id, transaction_id, customer_id, transaction_date, amount, status, c.country_code
FROM fact_transacciones t LEFT JOIN customers c USING (customer_id)
WHERE EXISTS (
    FROM in_force g
    WHERE principal = 'riesgo_regional' AND (g.country_code = '*' OR g.country_code = c.country_code)
)
