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
), rated AS (
    SELECT *, (sum(rows_failed) OVER earlier + 0.5::DOUBLE) / (sum(rows_checked) OVER earlier + 1) AS rate
    FROM per_rule
    WINDOW earlier AS (PARTITION BY rule ORDER BY run_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT run_date, rule, rows_checked, rows_failed, rows_checked * rate AS expected_failures,
    (rows_failed - expected_failures) / sqrt(rows_checked * rate * (1 - rate)) AS excess,
    (excess > 5 AND rows_failed >= 5) IS TRUE AS anomalous
FROM rated
