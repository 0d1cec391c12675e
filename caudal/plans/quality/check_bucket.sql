WITH classified AS (
    SELECT row_id, loan_id, days_past_due, dpd_bucket AS observed,
        CASE WHEN days_past_due > 90 THEN 'Mayor_90' WHEN days_past_due > 60 THEN '61-90'
             WHEN days_past_due > 30 THEN '31-60' WHEN days_past_due > 0 THEN '1-30'
             WHEN days_past_due = 0 THEN 'Al_Dia' END AS expected
    FROM fact_cartera_creditos
)
SELECT * FROM classified WHERE observed <> expected
