SELECT row_id, country_code, kpi_date,
    base_portfolio * (1 + 0.04::DOUBLE * (kpi_date - DATE '2024-01-01') / 365)
        * [0.95, 0.90, 0.97, 1.00, 1.02, 1.00, 1.03, 1.01, 0.98, 1.00, 1.04, 1.08][month(kpi_date)]
        AS planned_portfolio,
    if(isnan(total_portfolio), NULL, total_portfolio) / nullif(planned_portfolio, 0) AS attainment
FROM fact_kpis_diarios LEFT JOIN dim_paises USING (country_code)
