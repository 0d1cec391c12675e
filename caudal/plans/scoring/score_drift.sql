WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), scored AS (
    SELECT l.*, c.segment, c.credit_score
    FROM fact_cartera_creditos l JOIN customers c USING (customer_id)
    WHERE c.credit_score BETWEEN 300 AND 850
), banded AS (
    SELECT country_code, year(disbursement_date)::INT AS vintage,
        len([start FOR start IN [300, 420, 520, 620, 720] IF start <= credit_score]) AS band
    FROM scored
    WHERE country_code IS NOT NULL AND disbursement_date IS NOT NULL
), cells AS (
    SELECT DISTINCT country_code, vintage, unnest([1, 2, 3, 4, 5]) AS band FROM banded WHERE vintage >= 2024
), shares AS (
    SELECT country_code, c.vintage,
        count(*) FILTER (l.vintage = c.vintage) AS loans, count(*) FILTER (l.vintage < 2024) AS baseline_loans,
        (count(*) FILTER (l.vintage = c.vintage AND l.band = c.band) + 0.5::DOUBLE) / (loans + 2.5) AS a,
        (count(*) FILTER (l.vintage < 2024 AND l.band = c.band) + 0.5::DOUBLE) / (baseline_loans + 2.5) AS b
    FROM cells c JOIN banded l USING (country_code)
    GROUP BY country_code, c.vintage, c.band
)
SELECT country_code, vintage, loans, baseline_loans,
    CASE WHEN baseline_loans > 0 THEN sum((a - b) * ln(a / b)) END AS psi
FROM shares
GROUP BY country_code, vintage, loans, baseline_loans
