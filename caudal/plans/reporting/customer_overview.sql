WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), approved AS (
    SELECT * FROM current_transactions WHERE status = 'Aprobada'
), activity AS (
    SELECT customer_id, count(*) AS n, sum(amount) FILTER (amount > 0) AS paid,
        max(transaction_date) AS last_transaction
    FROM approved
    GROUP BY customer_id
), channels AS (
    SELECT customer_id, channel AS main_channel
    FROM approved
    WHERE channel IS NOT NULL
    GROUP BY customer_id, channel
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1
), credit AS (
    SELECT customer_id, count(*) AS n, sum(outstanding_balance) FILTER (NOT isnan(outstanding_balance)) AS owed,
        max(days_past_due) FILTER (days_past_due >= 0) AS worst_days_past_due
    FROM fact_cartera_creditos
    GROUP BY customer_id
)
SELECT customer_id, segment, country_code, kyc_status, coalesce(activity.n, 0) AS transactions,
    coalesce(paid, 0) AS approved_amount, last_transaction, main_channel, coalesce(credit.n, 0) AS loans,
    coalesce(owed, 0) AS balance, worst_days_past_due
FROM customers
LEFT JOIN activity USING (customer_id)
LEFT JOIN channels USING (customer_id)
LEFT JOIN credit USING (customer_id)
