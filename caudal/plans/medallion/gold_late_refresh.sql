WITH loaded AS (
    SELECT 'first' AS build, * FROM fact_transacciones WHERE load_date <= DATE '2026-03-31'
    UNION ALL
    SELECT 'final', * FROM fact_transacciones
), counted AS (
    SELECT * FROM loaded QUALIFY row_id = max(row_id) OVER (PARTITION BY build, transaction_id)
), totals AS (
    SELECT build, transaction_date, branch_id, count(*) AS transactions,
        coalesce(sum(try_cast(amount::VARCHAR AS DECIMAL(18, 2))) FILTER (status = 'Aprobada'), 0)::DECIMAL(18, 2)
            AS approved_amount
    FROM counted
    WHERE transaction_date IS NOT NULL
    GROUP BY build, transaction_date, branch_id
)
SELECT now.* EXCLUDE build, was.transactions AS transactions_before, was.approved_amount AS amount_before,
    (now.transactions <> was.transactions OR now.approved_amount <> was.approved_amount) IS TRUE AS restated
FROM (FROM totals WHERE build = 'final') now
LEFT JOIN (FROM totals WHERE build = 'first') was
    ON now.transaction_date = was.transaction_date AND now.branch_id IS NOT DISTINCT FROM was.branch_id
