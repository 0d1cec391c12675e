WITH branches AS (
    SELECT * FROM dim_sucursales
    QUALIFY row_id = min(row_id) OVER (PARTITION BY branch_id)
), current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), months AS (
    SELECT branch_id, date_trunc('month', transaction_date)::DATE AS month_start, country_code,
        count(*) AS transactions, count(DISTINCT customer_id) AS customers,
        coalesce(sum(money) FILTER (status = 'Aprobada' AND amount > 0), 0)::DECIMAL(18, 2) AS approved_amount,
        count(*) FILTER (status = 'Rechazada') / count(*) AS rejection_rate,
        count(*) FILTER (channel IN ('App', 'Web')) / count(*) AS digital_share
    FROM current_transactions JOIN branches USING (branch_id)
    WHERE transaction_date IS NOT NULL
    GROUP BY branch_id, month_start, country_code
)
SELECT *,
    (rank() OVER (PARTITION BY country_code, month_start ORDER BY approved_amount DESC))::INT AS country_rank
FROM months
