WITH loans AS (
    SELECT *, try_cast(outstanding_balance::VARCHAR AS DECIMAL(18, 2)) AS balance,
        try_cast(monthly_payment::VARCHAR AS DECIMAL(18, 2)) AS payment,
        CASE WHEN maturity_date <= DATE '2026-04-30' THEN 'matured'
            WHEN maturity_date > disbursement_date AND payment > 0 THEN 'scheduled'
            ELSE 'unscheduled' END AS kind
    FROM fact_cartera_creditos
    WHERE balance > 0
), due_days AS (
    SELECT *, disbursement_date + unnest(
        list_append(range(30, maturity_date - disbursement_date, 30), maturity_date - disbursement_date)
    )::INT AS due
    FROM loans WHERE kind = 'scheduled'
), instalments AS (
    SELECT *, balance + payment - sum(payment) OVER (PARTITION BY row_id ORDER BY due) AS remaining
    FROM due_days WHERE due > DATE '2026-04-30'
), debts AS (
    SELECT row_id, country_code, product_type, kind, date_trunc('month', due)::DATE AS month_start,
        if(due = maturity_date, remaining, least(payment, remaining)) AS owed
    FROM instalments
    UNION ALL
    SELECT row_id, country_code, product_type, kind, NULL, balance FROM loans WHERE kind <> 'scheduled'
)
SELECT country_code, product_type, kind, month_start, count(DISTINCT row_id) AS loans,
    sum(owed)::DECIMAL(18, 2) AS amount
FROM debts
WHERE owed > 0
GROUP BY ALL
