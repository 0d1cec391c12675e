WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), in_force AS (
    SELECT * FROM permisos_acceso
    WHERE valid_from <= DATE '2026-04-30' AND coalesce(valid_to >= DATE '2026-04-30', true)
)
SELECT grant_id, principal, role_name, country_code,
    CASE WHEN valid_to < DATE '2026-04-30' THEN 'expired'
         WHEN valid_from > DATE '2026-04-30' THEN 'future'
         WHEN (country_code = '*' OR country_code IN (SELECT country_code FROM dim_paises)) IS NOT TRUE
             THEN 'unlisted_country'
         WHEN EXISTS (
             FROM in_force other
             WHERE other.principal = g.principal AND other.role_name = g.role_name
                 AND if(other.country_code = g.country_code, other.grant_id < g.grant_id, other.country_code = '*')
         ) THEN 'redundant'
         ELSE 'in_force' END AS finding,
    (SELECT count(*) FROM customers c
     WHERE g.grant_id IN (SELECT grant_id FROM in_force) AND g.country_code IN ('*', c.country_code))
        AS customers_visible
FROM permisos_acceso g
