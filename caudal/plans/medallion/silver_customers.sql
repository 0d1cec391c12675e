WITH repaired AS (
    SELECT row_id, customer_id,
        coalesce(([label FOR label IN ['Retail', 'PYME', 'Corporativo', 'Premium']
                   IF lower(label) = lower(trim(segment, ' '))])[1], segment) AS segment,
        coalesce(
            (SELECT min(p.country_code) FROM dim_paises p
             WHERE lower(p.country_code) = lower(trim(t.country_code, ' '))),
            (SELECT min(p.country_code) FROM dim_paises p WHERE p.country_name = t.country_name),
            t.country_code
        ) AS country_code,
        credit_score, acquisition_date
    FROM dim_clientes t
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'missing_id'
             WHEN row_id > min(row_id) OVER (PARTITION BY customer_id) THEN 'duplicate_id' END,
        CASE WHEN (country_code IN (SELECT country_code FROM dim_paises)) IS NOT TRUE THEN 'bad_country' END,
        CASE WHEN (segment IN ['Retail', 'PYME', 'Corporativo', 'Premium']) IS NOT TRUE THEN 'bad_segment' END,
        CASE WHEN credit_score NOT BETWEEN 300 AND 850 THEN 'bad_score' END,
        CASE WHEN acquisition_date > DATE '2026-04-30' THEN 'future_date' END
    ) AS reasons
    FROM repaired
)
SELECT * EXCLUDE reasons, reasons = '' AS kept, reasons FROM judged
