SELECT t.row_id, t.transaction_id, count(entry_id) AS entries,
    coalesce(sum(e.amount), 0)::DECIMAL(18, 2) AS posted_amount, min(posted_at) AS first_posted_at,
    if(count(entry_id) > 0, 'posted', 'overdue') AS outcome
FROM fact_transacciones t
LEFT JOIN (SELECT DISTINCT * FROM core_movimientos) e
    ON e.transaction_id = t.transaction_id
    AND epoch_us(posted_at) >= epoch_us(transaction_date)
    AND epoch_us(posted_at) < epoch_us(transaction_date) + 72 * 3600000000
WHERE status = 'Aprobada' AND transaction_date IS NOT NULL
GROUP BY t.row_id, t.transaction_id
