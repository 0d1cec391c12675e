WITH current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), unposted AS (
    SELECT * FROM current_transactions ANTI JOIN core_movimientos USING (transaction_id) WHERE status = 'Aprobada'
), entries AS (
    SELECT DISTINCT * FROM core_movimientos WHERE transaction_id IS NULL
), fits AS (
    SELECT e.entry_id, t.transaction_id, count(*) OVER (PARTITION BY t.transaction_id) AS entries_fitted
    FROM entries e JOIN unposted t ON t.customer_id = e.customer_id AND t.money = e.amount
    WHERE e.value_date - t.transaction_date BETWEEN 0 AND 3
), counted AS (
    SELECT entry_id, count(fits.transaction_id) AS candidates,
        CASE WHEN count(*) = 1 AND max(entries_fitted) = 1 THEN max(fits.transaction_id) END AS matched
    FROM entries LEFT JOIN fits USING (entry_id)
    GROUP BY entry_id
)
SELECT entry_id, candidates,
    CASE WHEN candidates = 0 THEN 'unmatched' WHEN matched IS NULL THEN 'ambiguous' ELSE 'matched' END AS outcome,
    matched AS transaction_id
FROM counted
