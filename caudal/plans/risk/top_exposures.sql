WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), exposures AS (
    SELECT country_code, customer_id, count(*) AS loans,
        sum(outstanding_balance::VARCHAR::DECIMAL(18, 2))::DECIMAL(18, 2) AS exposure
    FROM fact_cartera_creditos
    WHERE customer_id IS NOT NULL AND country_code IS NOT NULL
        AND outstanding_balance > 0 AND NOT isnan(outstanding_balance)
    GROUP BY country_code, customer_id
)
SELECT e.country_code, (row_number() OVER ranking)::INT AS place, customer_id, segment, loans, exposure,
    exposure::DOUBLE / nullif(sum(exposure) OVER country, 0) AS exposure_share,
    (sum(exposure) OVER ranking)::DOUBLE / nullif(sum(exposure) OVER country, 0) AS cumulative_share
FROM exposures e LEFT JOIN customers USING (customer_id)
WINDOW country AS (PARTITION BY e.country_code),
    ranking AS (PARTITION BY e.country_code ORDER BY exposure DESC, customer_id)
QUALIFY place <= 20
