WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM core_movimientos WHERE amount >= 10000 AND customer_id <> counterparty_id
), ends AS (
    SELECT customer_id, counterparty_id AS other, amount AS sent, amount * 0 AS received FROM links
    UNION ALL
    SELECT counterparty_id, customer_id, amount * 0, amount FROM links
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS origin FROM ends
    UNION
    SELECT other, origin FROM reached JOIN ends USING (customer_id) WHERE origin < other
), members AS (
    SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached
    GROUP BY customer_id
)
SELECT customer_id, group_id, group_size,
    sum(sent)::DECIMAL(18, 2) AS sent_amount, sum(received)::DECIMAL(18, 2) AS received_amount
FROM members JOIN ends USING (customer_id)
GROUP BY customer_id, group_id, group_size
