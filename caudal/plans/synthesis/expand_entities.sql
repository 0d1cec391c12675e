WITH sized AS (
    SELECT country_code, country_order,
        (sum(outstanding_balance::VARCHAR::DECIMAL(18, 2)) * 100)::BIGINT // 2500000 AS slots
    FROM fact_cartera_creditos JOIN dim_paises USING (country_code)
    WHERE outstanding_balance > 0 AND NOT isnan(outstanding_balance)
    GROUP BY ALL
), expanded AS (
    SELECT *, unnest(range(1, slots + 1)) AS local_no FROM sized
)
SELECT country_code, local_no, row_number() OVER (ORDER BY country_order, country_code, local_no) AS global_no
FROM expanded
