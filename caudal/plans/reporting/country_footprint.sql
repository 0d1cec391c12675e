WITH everything AS (
    SELECT country_code, 'customer' AS kind, NULL::DOUBLE AS owed FROM dim_clientes
    UNION ALL SELECT country_code, 'branch', NULL FROM dim_sucursales
    UNION ALL SELECT country_code, 'loan', if(isnan(outstanding_balance), NULL, outstanding_balance)
    FROM fact_cartera_creditos
)
SELECT grouping(country_code) = 1 AS is_total, country_code,
    count(*) FILTER (kind = 'customer') AS customers, count(*) FILTER (kind = 'branch') AS branches,
    count(*) FILTER (kind = 'loan') AS loans, coalesce(sum(owed), 0) AS portfolio
FROM everything
GROUP BY ROLLUP (country_code)
