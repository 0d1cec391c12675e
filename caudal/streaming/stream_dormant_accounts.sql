WITH activity AS (
    SELECT customer_id, transaction_id, transaction_date,
        max(transaction_date) OVER (
            PARTITION BY customer_id ORDER BY load_date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS last_active
    FROM fact_transacciones
    WHERE status = 'Aprobada' AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
), silences AS (
    SELECT customer_id, last_active, 'reactivated' AS outcome, transaction_date AS reactivated_on, transaction_id,
        transaction_date - last_active AS silent_days
    FROM activity
    UNION ALL
    SELECT customer_id, max(transaction_date), 'dormant', NULL, NULL,
        (SELECT max(load_date) FROM fact_transacciones) - max(transaction_date)
    FROM activity
    GROUP BY customer_id
)
SELECT * REPLACE (silent_days::INT AS silent_days) FROM silences WHERE silent_days > 90
