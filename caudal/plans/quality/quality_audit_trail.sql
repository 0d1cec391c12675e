WITH runs AS (
    SELECT load_date AS run_date, count(*) AS rows_checked,
        count(*) FILTER (amount = 0 AND status = 'Aprobada') AS approved_zero,
        count(*) FILTER (transaction_date IS NULL) AS missing_date,
        count(customer_id) - count(*) FILTER (customer_id IN (SELECT customer_id FROM dim_clientes))
            AS unknown_customer,
        count(*) FILTER (amount < 0) AS negative_amount
    FROM fact_transacciones
    GROUP BY load_date
), per_rule AS (
    UNPIVOT runs ON approved_zero, missing_date, unknown_customer, negative_amount
    INTO NAME rule VALUE rows_failed
)
SELECT run_date, rule, rows_checked, rows_failed, 1 - rows_failed / rows_checked AS pass_rate,
    lag(run_date) OVER in_time AS previous_run, rows_failed - lag(rows_failed) OVER in_time AS failed_change
FROM per_rule
WINDOW in_time AS (PARTITION BY rule ORDER BY run_date)
