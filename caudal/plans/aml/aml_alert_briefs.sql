WITH customers AS (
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
SELECT customer_id, alert_date, rule, n::BIGINT AS transactions, money::DECIMAL(18, 2) AS amount,
    count(*) OVER (PARTITION BY customer_id ORDER BY alert_date
        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS earlier_alerts,
    country_code, segment, kyc_status,
    n || ' transaction(s) ' || CASE rule
        WHEN 'large_amount' THEN 'of USD 10,000 or more on '
        WHEN 'structuring' THEN 'from USD 7,000 to just below USD 10,000 in the 7 days up to '
        WHEN 'spike' THEN 'far above the customer''s previous 30 days on '
    END || alert_date || ', USD ' || money || ' in total. ' || earlier_alerts || ' alert(s) in the 90 days before.'
        || if(kyc_status = 'Vigente', '', ' No valid identity check is on file.') AS brief
FROM raised LEFT JOIN customers USING (customer_id)
