WITH reported AS (
    SELECT * REPLACE (if(isnan(total_portfolio), NULL, total_portfolio) AS total_portfolio)
    FROM fact_kpis_diarios
    WHERE country_code IN (SELECT country_code FROM dim_paises)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY country_code, kpi_date)
), months AS (
    SELECT country_code, date_trunc('month', kpi_date)::DATE AS month_start, count(*) AS days_reported,
        arg_max(total_portfolio, kpi_date) AS closing_portfolio,
        coalesce(sum(new_disbursements) FILTER (NOT isnan(new_disbursements)), 0) AS new_disbursements,
        coalesce(sum(collections) FILTER (NOT isnan(collections)), 0) AS collections,
        coalesce(sum(provision_expense) FILTER (NOT isnan(provision_expense)), 0) AS provision_expense,
        sum(npl_ratio * total_portfolio) / sum(total_portfolio) AS npl_ratio
    FROM reported
    WHERE total_portfolio > 0 AND reported.npl_ratio BETWEEN 0 AND 1
    GROUP BY country_code, month_start
)
SELECT now.*, was.npl_ratio AS previous_npl_ratio
FROM months now
LEFT JOIN months was
    ON was.country_code = now.country_code AND was.month_start = now.month_start - INTERVAL 1 MONTH
