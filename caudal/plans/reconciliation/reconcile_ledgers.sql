WITH warehouse AS (
    SELECT transaction_id, count(*) AS n, sum(try_cast(amount::VARCHAR AS DECIMAL(18, 2))) AS money
    FROM fact_transacciones
    WHERE status = 'Aprobada'
    GROUP BY transaction_id
), core AS (
    SELECT transaction_id, count(*) AS n, sum(amount) AS money
    FROM (SELECT DISTINCT * FROM core_movimientos WHERE transaction_id IS NOT NULL)
    GROUP BY transaction_id
)
SELECT transaction_id, coalesce(w.n, 0) AS warehouse_rows, coalesce(c.n, 0) AS core_rows,
    coalesce(w.money, 0)::DECIMAL(18, 2) AS warehouse_amount, coalesce(c.money, 0)::DECIMAL(18, 2) AS core_amount,
    (warehouse_amount - core_amount)::DECIMAL(18, 2) AS gap,
    CASE WHEN c.n IS NULL THEN 'warehouse_only' WHEN w.n IS NULL THEN 'core_only'
         WHEN w.n > 1 OR c.n > 1 THEN 'duplicated' WHEN abs(gap) <= 0.01 THEN 'matched'
         ELSE 'different' END AS outcome
FROM warehouse w FULL JOIN core c USING (transaction_id)
