WITH current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), days AS (
    SELECT DISTINCT branch_id,
        unnest(generate_series(DATE '2025-01-01', DATE '2026-04-30', INTERVAL 1 DAY))::DATE AS activity_date
    FROM dim_sucursales
), active AS (
    SELECT branch_id, transaction_date, count(*) AS n
    FROM current_transactions
    WHERE transaction_date >= DATE '2025-01-01'
    GROUP BY ALL
)
SELECT d.branch_id, activity_date, if(transaction_date = activity_date, n, 0) AS transactions,
    transaction_date AS last_active_date, (activity_date - transaction_date)::INT AS idle_days
FROM days d ASOF LEFT JOIN active a ON d.branch_id = a.branch_id AND activity_date >= transaction_date
