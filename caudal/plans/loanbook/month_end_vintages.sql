WITH month_ends AS (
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
)
SELECT month_end, country_code, year(disbursement_date)::INT AS vintage, count(*) AS loans, sum(owed) AS balance,
    coalesce(sum(owed) FILTER (days_past_due > 90), 0) / nullif(sum(owed), 0) AS npl_ratio,
    coalesce(sum(owed) FILTER (days_past_due > 30), 0) / nullif(sum(owed), 0) AS mora_ratio
FROM present
WHERE days_past_due >= 0
GROUP BY month_end, country_code, vintage
