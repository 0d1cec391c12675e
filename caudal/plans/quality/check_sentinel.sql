SELECT row_id, kpi_date, country_code, yoy_portfolio_growth AS observed
FROM fact_kpis_diarios
WHERE yoy_portfolio_growth = 999.99
