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
), customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), paid AS (
    SELECT customer_id, transaction_date AS alert_date, money
    FROM current_transactions
    WHERE status = 'Aprobada' AND customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
), days AS (
    SELECT customer_id, alert_date, count(*) AS n, sum(money) AS money FROM paid GROUP BY ALL
), near_days AS (
    SELECT customer_id, alert_date, count(*) AS n, sum(money) AS money
    FROM paid WHERE paid.money >= 7000 AND paid.money < 10000 GROUP BY ALL
), raised AS (
    SELECT customer_id, alert_date, 'large_amount' AS rule, count(*) AS n, sum(money) AS money
    FROM paid WHERE paid.money >= 10000 GROUP BY customer_id, alert_date
    UNION ALL
    SELECT customer_id, now.alert_date, 'structuring', sum(was.n), sum(was.money)
    FROM near_days now JOIN near_days was USING (customer_id)
    WHERE now.alert_date - was.alert_date BETWEEN 0 AND 6
    GROUP BY customer_id, now.alert_date
    HAVING sum(was.n) >= 3
    UNION ALL
    SELECT customer_id, now.alert_date, 'spike', now.n, now.money
    FROM days now JOIN days was USING (customer_id)
    WHERE now.alert_date - was.alert_date BETWEEN 1 AND 30
    GROUP BY customer_id, now.alert_date, now.n, now.money
    HAVING count(*) >= 5 AND now.money * 100 > avg(was.money * 100) + 3 * stddev_samp(was.money * 100)
)
SELECT coalesce(group_id, customer_id) AS case_id, coalesce(max(group_size), 1) AS linked_customers,
    count(DISTINCT customer_id) AS alerted_customers,
    count(DISTINCT customer_id) FILTER (kyc_status IS DISTINCT FROM 'Vigente') AS unverified_customers,
    count(*) AS alerts, count(*) FILTER (rule = 'structuring') AS structuring_alerts,
    min(alert_date) AS first_alert, max(alert_date) AS last_alert
FROM raised LEFT JOIN members USING (customer_id) LEFT JOIN customers USING (customer_id)
GROUP BY case_id
