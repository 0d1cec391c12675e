WITH classified AS (
    SELECT *,
        CASE WHEN days_past_due > 90 THEN 'Mayor_90' WHEN days_past_due > 60 THEN '61-90'
             WHEN days_past_due > 30 THEN '31-60' WHEN days_past_due > 0 THEN '1-30'
             WHEN days_past_due = 0 THEN 'Al_Dia' END AS new_bucket,
        CASE WHEN days_past_due > 90 THEN 'Castigado' WHEN days_past_due > 30 THEN 'Vencido'
             WHEN days_past_due >= 0 THEN 'Vigente' END AS new_status
    FROM fact_cartera_creditos
), judged AS (
    SELECT loan_id, days_past_due, new_bucket AS dpd_bucket, new_status AS status,
        new_bucket IS DISTINCT FROM l.dpd_bucket OR new_status IS DISTINCT FROM l.status AS reclassified,
        concat_ws(',',
            CASE WHEN (customer_id IN (SELECT customer_id FROM dim_clientes)) IS NOT TRUE
                 THEN 'unknown_customer' END,
            CASE WHEN days_past_due IS NULL OR days_past_due < 0 THEN 'bad_days' END,
            CASE WHEN maturity_date < disbursement_date THEN 'bad_maturity' END,
            CASE WHEN coalesce(
                 5 * try_cast(outstanding_balance::VARCHAR AS DECIMAL(34, 18))
                     > 6 * try_cast(original_amount::VARCHAR AS DECIMAL(34, 18)),
                 outstanding_balance > 1.2 * original_amount
             ) AND NOT isnan(outstanding_balance)
                 THEN 'inflated_balance' END,
            CASE WHEN coalesce(isnan(interest_rate), true) THEN 'missing_rate' END
        ) AS reasons
    FROM classified l
)
SELECT * EXCLUDE reasons, reasons = '' AS kept, reasons FROM judged
