WITH states AS (
    SELECT loan_id, DATE '2026-04-30' AS since, true AS present, dpd_bucket, status FROM fact_cartera_creditos
    UNION ALL
    SELECT loan_id, effective_date, op <> 'D', dpd_bucket, status
    FROM cambios_cartera
    WHERE effective_date > DATE '2026-04-30'
    QUALIFY row_number() OVER (PARTITION BY loan_id, effective_date ORDER BY change_id DESC) = 1
), islands AS (
    SELECT *, lead(since, 1, DATE 'infinity') OVER (PARTITION BY loan_id ORDER BY since) AS until,
        row_number() OVER (PARTITION BY loan_id ORDER BY since)
            - row_number() OVER (PARTITION BY loan_id, present, dpd_bucket, status ORDER BY since) AS island
    FROM states
), periods AS (
    SELECT loan_id, min(since) AS valid_from, nullif(max(until), DATE 'infinity') AS valid_to, dpd_bucket, status
    FROM islands
    WHERE present
    GROUP BY loan_id, dpd_bucket, status, island
)
SELECT loan_id, (row_number() OVER (PARTITION BY loan_id ORDER BY valid_from))::INT AS version,
    valid_from, valid_to, dpd_bucket, status, valid_to IS NULL AS is_current
FROM periods
