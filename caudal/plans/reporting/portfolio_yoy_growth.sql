WITH reported AS (
    SELECT * REPLACE (if(isnan(total_portfolio), NULL, total_portfolio) AS total_portfolio)
    FROM fact_kpis_diarios
    WHERE country_code IN (SELECT country_code FROM dim_paises)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY country_code, kpi_date)
)
SELECT now.country_code, now.kpi_date, now.total_portfolio, was.total_portfolio AS prior_portfolio,
    now.total_portfolio / nullif(was.total_portfolio, 0) - 1 AS growth
FROM reported now
LEFT JOIN reported was ON was.country_code = now.country_code AND was.kpi_date = now.kpi_date - INTERVAL 1 YEAR
