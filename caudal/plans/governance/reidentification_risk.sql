WITH customers AS (
    SELECT DISTINCT * EXCLUDE (row_id) FROM dim_clientes
    QUALIFY customer_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY customer_id)
), crowded AS (
    SELECT country_code, count(*) OVER (
        PARTITION BY left(customer_name, 1), segment, country_code, floor(credit_score / 50), risk_profile
    ) AS crowd
    FROM customers
)
SELECT country_code, count(*) AS customers, count(*) FILTER (crowd = 1) AS singled_out,
    count(*) FILTER (crowd < 5) AS in_small_crowds, avg(1 / crowd) AS mean_guess_chance
FROM crowded
GROUP BY country_code
