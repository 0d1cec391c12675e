WITH repaired AS (
    SELECT row_id, branch_id,
        coalesce(([label FOR label IN ['Sucursal', 'Agencia', 'Corresponsal', 'Digital']
                   IF lower(label) = lower(trim(branch_type, ' '))])[1], branch_type) AS branch_type,
        coalesce(
            (SELECT min(p.country_code) FROM dim_paises p
             WHERE lower(p.country_code) = lower(trim(t.country_code, ' '))),
            (SELECT min(p.country_code) FROM dim_paises p WHERE p.country_name = t.country_name),
            t.country_code
        ) AS country_code
    FROM dim_sucursales t
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN row_id > min(row_id) OVER (PARTITION BY branch_id) THEN 'duplicate_id' END,
        CASE WHEN (country_code IN (SELECT country_code FROM dim_paises)) IS NOT TRUE THEN 'bad_country' END,
        CASE WHEN (branch_type IN ['Sucursal', 'Agencia', 'Corresponsal', 'Digital']) IS NOT TRUE THEN 'bad_type' END
    ) AS reasons
    FROM repaired
)
SELECT * EXCLUDE reasons, reasons = '' AS kept, reasons FROM judged
