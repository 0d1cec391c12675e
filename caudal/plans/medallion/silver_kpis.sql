WITH repaired AS (
    SELECT row_id, kpi_date,
        coalesce(
            (SELECT min(p.country_code) FROM dim_paises p
             WHERE lower(p.country_code) = lower(trim(t.country_code, ' '))),
            (SELECT min(p.country_code) FROM dim_paises p WHERE p.country_name = t.country_name),
            t.country_code
        ) AS country_code,
        if(isnan(total_portfolio), NULL, total_portfolio) AS total_portfolio,
        if(isnan(npl_ratio), NULL, npl_ratio) AS npl_ratio,
        nullif(if(isnan(yoy_portfolio_growth), NULL, yoy_portfolio_growth), 999.99) AS yoy_portfolio_growth,
        if(isnan(new_disbursements), NULL, new_disbursements) AS new_disbursements
    FROM fact_kpis_diarios t
), judged AS (
    SELECT * EXCLUDE new_disbursements, concat_ws(',',
        CASE WHEN (country_code IN (SELECT country_code FROM dim_paises)) IS NOT TRUE THEN 'bad_country'
             WHEN row_id < max(row_id) OVER (PARTITION BY country_code, kpi_date) THEN 'superseded' END,
        CASE WHEN npl_ratio NOT BETWEEN 0 AND 1 THEN 'bad_ratio' END,
        CASE WHEN total_portfolio = 0 AND new_disbursements > 0 THEN 'zero_portfolio' END
    ) AS reasons
    FROM repaired
)
SELECT * EXCLUDE reasons, reasons = '' AS kept, reasons FROM judged
