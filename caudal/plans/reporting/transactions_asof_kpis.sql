WITH repaired AS (
    SELECT row_id, kpi_date,
        coalesce(
            (SELECT min(p.country_code) FROM dim_paises p
             WHERE lower(p.country_code) = lower(trim(t.country_code, ' '))),
            (SELECT min(p.country_code) FROM dim_paises p WHERE p.country_name = t.country_name)
        ) AS country_code,
        if(isnan(total_portfolio), NULL, total_portfolio) AS total_portfolio,
        if(isnan(npl_ratio), NULL, npl_ratio) AS npl_ratio,
        if(isnan(new_disbursements), NULL, new_disbursements) AS new_disbursements
    FROM fact_kpis_diarios t
), reports AS (
    SELECT * FROM repaired
    QUALIFY row_id = max(row_id) OVER (PARTITION BY country_code, kpi_date)
        AND (npl_ratio NOT BETWEEN 0 AND 1 OR total_portfolio = 0 AND new_disbursements > 0) IS NOT TRUE
), customers AS (
    SELECT customer_id, country_code FROM dim_clientes QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
)
SELECT t.row_id, transaction_id, transaction_date, t.country_code, kpi_date, total_portfolio, npl_ratio,
    (transaction_date - kpi_date)::INT AS age_days
FROM (SELECT * FROM fact_transacciones LEFT JOIN customers USING (customer_id)) t
ASOF LEFT JOIN reports r ON t.country_code = r.country_code AND t.transaction_date >= r.kpi_date
