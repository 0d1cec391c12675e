WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), current_transactions AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), days AS (
    SELECT country_code,
        unnest(generate_series(DATE '2024-01-01', DATE '2026-04-30', INTERVAL 1 DAY))::DATE AS kpi_date
    FROM dim_paises
), lending AS (
    SELECT country_code, kpi_date, sum(principal) AS portfolio,
        sum(principal) FILTER (disbursement_date = kpi_date) AS disbursed
    FROM (SELECT *, try_cast(original_amount::VARCHAR AS DECIMAL(18, 2)) AS principal FROM fact_cartera_creditos)
    JOIN days USING (country_code)
    WHERE disbursement_date <= kpi_date AND kpi_date < maturity_date
    GROUP BY ALL
), activity AS (
    SELECT country_code, transaction_date AS kpi_date, count(DISTINCT customer_id) AS active,
        sum(money) FILTER (amount > 0 AND transaction_type = 'Pago') AS collected
    FROM current_transactions JOIN customers USING (customer_id)
    WHERE status = 'Aprobada'
    GROUP BY ALL
), acquisitions AS (
    SELECT country_code, acquisition_date AS kpi_date, count(*) AS acquired FROM customers GROUP BY ALL
)
SELECT country_code, kpi_date, coalesce(portfolio, 0)::DECIMAL(18, 2) AS total_portfolio,
    coalesce(disbursed, 0)::DECIMAL(18, 2) AS new_disbursements,
    coalesce(collected, 0)::DECIMAL(18, 2) AS collections,
    coalesce(active, 0) AS active_customers, coalesce(acquired, 0) AS new_customers
FROM days
LEFT JOIN lending USING (country_code, kpi_date)
LEFT JOIN activity USING (country_code, kpi_date)
LEFT JOIN acquisitions USING (country_code, kpi_date)
