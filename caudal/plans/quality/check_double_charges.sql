WITH current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), charges AS (
    SELECT *, [branch_id, transaction_type, channel, product, currency]::VARCHAR AS description
    FROM current_transactions WHERE status = 'Aprobada' AND amount > 0
)
SELECT own.transaction_id, min(twin.transaction_id) AS first_transaction_id,
    customer_id, transaction_date, amount, count(*) AS charges
FROM charges own
JOIN charges twin USING (customer_id, transaction_date, amount, description)
GROUP BY own.transaction_id, customer_id, transaction_date, amount
HAVING own.transaction_id > first_transaction_id
