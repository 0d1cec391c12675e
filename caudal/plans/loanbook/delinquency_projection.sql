WITH RECURSIVE month_ends AS (
    SELECT last_day(DATE '2026-04-01' + to_months(step::INT)) AS month_end FROM range(5) t(step)
), versions AS (
    SELECT * FROM cambios_cartera
    UNION ALL BY NAME
    SELECT *, row_id AS change_id, 'I' AS op, DATE '-infinity' AS effective_date FROM fact_cartera_creditos
), present AS (
    SELECT *, if(NOT isnan(outstanding_balance), outstanding_balance, 0) AS owed
    FROM versions JOIN month_ends ON effective_date <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, loan_id ORDER BY effective_date DESC, change_id DESC) = 1
        AND op <> 'D'
), states AS (
    SELECT month_end, loan_id, owed, coalesce(
        CASE WHEN days_past_due > 90 THEN 'Mayor_90' WHEN days_past_due > 60 THEN '61-90'
             WHEN days_past_due > 30 THEN '31-60' WHEN days_past_due > 0 THEN '1-30'
             WHEN days_past_due = 0 THEN 'Al_Dia' END, 'unknown') AS state
    FROM present
), moves AS (
    SELECT last_day(was.month_end + 1) AS month_end, was.state AS from_bucket,
        coalesce(now.state, 'closed') AS to_bucket, was.owed
    FROM states was
    LEFT JOIN states now ON now.loan_id = was.loan_id AND now.month_end = last_day(was.month_end + 1)
    WHERE was.month_end < DATE '2026-08-31'
), every_state AS (
    SELECT unnest(['Al_Dia', '1-30', '31-60', '61-90', 'Mayor_90', 'unknown', 'closed']) AS state
), chances AS (
    SELECT state AS origin, coalesce(to_bucket, state) AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM every_state LEFT JOIN moves ON from_bucket = state
    GROUP BY state, to_bucket
), path AS (
    SELECT 0 AS months_ahead, state, count(loan_id)::DOUBLE AS expected_loans
    FROM every_state LEFT JOIN (FROM states WHERE month_end = DATE '2026-08-31') USING (state)
    GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_loans * chance)
    FROM path JOIN chances ON origin = state
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT * FROM path
