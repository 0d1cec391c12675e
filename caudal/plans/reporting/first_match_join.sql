WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), branches AS (
    SELECT * FROM dim_sucursales
    QUALIFY row_id = min(row_id) OVER (PARTITION BY branch_id)
)
SELECT t.row_id, transaction_id, amount, c.row_id IS NOT NULL AS customer_found, segment,
    coalesce(c.country_code, 'NI') AS country_code, if(c.row_id IS NULL, 'B', risk_profile) AS risk_profile,
    b.row_id IS NOT NULL AS branch_found, branch_type, region
FROM fact_transacciones t
LEFT JOIN customers c USING (customer_id)
LEFT JOIN branches b USING (branch_id)
