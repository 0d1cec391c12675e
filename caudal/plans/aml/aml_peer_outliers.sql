WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), volumes AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month_start,
        country_code, segment, kyc_status, sum(money)::DECIMAL(18, 2) AS volume
    FROM current_transactions JOIN customers USING (customer_id)
    WHERE status = 'Aprobada' AND transaction_date IS NOT NULL AND amount > 0
    GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER peer_group AS peers,
        quantile_cont((volume * 100)::BIGINT, [0.25, 0.75]) OVER peer_group AS quartiles
    FROM volumes
    WINDOW peer_group AS (PARTITION BY month_start, country_code, segment)
)
SELECT * EXCLUDE quartiles, (4 * quartiles[2] - 3 * quartiles[1]) / 100 AS threshold,
    peers >= 8 AND volume * 100 > 4 * quartiles[2] - 3 * quartiles[1] AS outlier
FROM compared
