WITH current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), warehouse AS (
    SELECT branch_id, transaction_date AS day, count(*) AS n, sum(money) AS money
    FROM current_transactions
    WHERE status = 'Aprobada' AND transaction_date IS NOT NULL
    GROUP BY branch_id, transaction_date
), core AS (
    SELECT branch_id, value_date AS day, count(*) AS n, sum(amount) AS money
    FROM (SELECT DISTINCT * FROM core_movimientos)
    GROUP BY branch_id, value_date
), compared AS (
    SELECT coalesce(w.branch_id, c.branch_id) AS branch_id, coalesce(w.day, c.day) AS business_date,
        coalesce(w.n, 0) AS warehouse_rows, coalesce(c.n, 0) AS core_rows,
        coalesce(w.money, 0)::DECIMAL(18, 2) AS warehouse_amount,
        coalesce(c.money, 0)::DECIMAL(18, 2) AS core_amount,
        (warehouse_amount - core_amount)::DECIMAL(18, 2) AS gap
    FROM warehouse w FULL JOIN core c ON w.day = c.day AND w.branch_id IS NOT DISTINCT FROM c.branch_id
)
SELECT *, (sum(gap) OVER (PARTITION BY branch_id ORDER BY business_date))::DECIMAL(18, 2) AS running_gap,
    abs(gap) <= 0.01 AS balanced
FROM compared
