WITH suspects AS (
    SELECT DISTINCT * FROM core_movimientos WHERE customer_id IS NOT NULL AND amount >= 7000 AND amount < 10000
)
SELECT now.entry_id, customer_id, now.posted_at, count(*) AS window_entries,
    sum(was.amount)::DECIMAL(18, 2) AS window_amount
FROM suspects now JOIN suspects was USING (customer_id)
WHERE was.posted_at <= now.posted_at AND epoch_us(now.posted_at) - epoch_us(was.posted_at) < 168 * 3600000000
GROUP BY now.entry_id, customer_id, now.posted_at
HAVING count(*) >= 3
