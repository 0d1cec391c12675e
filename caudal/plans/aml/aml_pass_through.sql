WITH transfers AS (
    SELECT DISTINCT entry_id, customer_id, counterparty_id, posted_at::TIMESTAMPTZ AS posted_at, amount
    FROM core_movimientos
    WHERE customer_id <> counterparty_id AND amount > 0
), receipts AS (
    SELECT entry_id, counterparty_id AS customer_id, transfers.customer_id AS payer_id, posted_at AS received_at,
        amount AS received
    FROM transfers
    WHERE amount >= 5000
), traced AS (
    SELECT receipts.entry_id, sent.amount
    FROM transfers sent
    JOIN receipts ON sent.customer_id = receipts.customer_id
        AND received_at < posted_at AND posted_at <= received_at + INTERVAL 72 HOUR
    QUALIFY row_number() OVER (PARTITION BY sent.entry_id ORDER BY received_at DESC, received DESC, receipts.entry_id) = 1
)
SELECT entry_id, customer_id, payer_id, received_at, received, count(amount) AS transfers_out,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS passed_on,
    coalesce(sum(amount), 0) >= 0.8 * received::DECIMAL(30, 2) AS is_alert
FROM receipts
LEFT JOIN traced USING (entry_id)
GROUP BY entry_id, customer_id, payer_id, received_at, received
