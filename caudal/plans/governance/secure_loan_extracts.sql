WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), in_force AS (
    SELECT * FROM permisos_acceso
    WHERE valid_from <= DATE '2026-04-30' AND coalesce(valid_to >= DATE '2026-04-30', true)
), covered AS (
    SELECT principal, l.row_id, bool_or(role_name = 'auditor') AS unmasked
    FROM fact_cartera_creditos l JOIN in_force g ON g.country_code = '*' OR g.country_code = l.country_code
    GROUP BY principal, l.row_id
)
SELECT principal, loan_id, l.country_code, outstanding_balance, days_past_due, unmasked,
    if(unmasked, l.customer_id, NULL) AS customer_id, if(unmasked, customer_name, NULL) AS customer_name
FROM covered
JOIN fact_cartera_creditos l USING (row_id)
LEFT JOIN customers c ON c.customer_id = l.customer_id
