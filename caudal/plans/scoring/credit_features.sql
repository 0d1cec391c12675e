WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), habits AS (
    SELECT customer_id, count(*) AS n, avg(amount) FILTER (amount > 0) AS tx_mean_amount,
        count(*) FILTER (status = 'Rechazada') / count(*) AS tx_rejection_rate
    FROM current_transactions
    WHERE transaction_date <= DATE '2026-04-30'
    GROUP BY customer_id
)
SELECT loan_id, (days_past_due > 90)::INT AS label, product_type,
    if(isnan(original_amount), NULL, original_amount) AS original_amount,
    if(isnan(interest_rate), NULL, interest_rate) AS interest_rate,
    segment, risk_profile, kyc_status,
    CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score END AS credit_score,
    CASE WHEN acquisition_date <= DATE '2026-04-30' THEN DATE '2026-04-30' - acquisition_date END::INT
        AS tenure_days,
    coalesce(n, 0) AS tx_count, tx_mean_amount, tx_rejection_rate
FROM fact_cartera_creditos
LEFT JOIN customers USING (customer_id)
LEFT JOIN habits USING (customer_id)
WHERE days_past_due >= 0
