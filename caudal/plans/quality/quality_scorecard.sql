WITH shared_customers AS (
    SELECT customer_id FROM dim_clientes GROUP BY ALL HAVING count(*) > 1
), shared_branches AS (
    SELECT branch_id FROM dim_sucursales GROUP BY ALL HAVING count(*) > 1
), counted AS (
    SELECT 'dim_clientes' AS table_name, count(*) AS rows_checked, [1, 2, 3, 4, 5] AS rules, [
        count(*) FILTER (country_code IS NULL),
        count(*) FILTER (acquisition_date > DATE '2026-04-30'),
        count(*) FILTER (customer_id IN (FROM shared_customers)),
        count(*) FILTER (segment NOT IN ('Retail', 'PYME', 'Corporativo', 'Premium')),
        count(*) FILTER (credit_score NOT BETWEEN 300 AND 850)
    ] AS failures
    FROM dim_clientes
    UNION ALL
    SELECT 'dim_sucursales', count(*), [6, 7, 8], [
        count(*) FILTER (country_code IS NULL),
        count(*) FILTER (branch_id IN (FROM shared_branches)),
        count(*) FILTER (branch_type NOT IN ('Sucursal', 'Agencia', 'Corresponsal', 'Digital'))
    ]
    FROM dim_sucursales
    UNION ALL
    SELECT 'fact_transacciones', count(*), [9, 10, 11, 12], [
        count(*) FILTER (amount = 0 AND status = 'Aprobada'),
        count(*) FILTER (transaction_date IS NULL),
        count(customer_id) - count(*) FILTER (customer_id IN (SELECT customer_id FROM dim_clientes)),
        count(*) FILTER (amount < 0)
    ]
    FROM fact_transacciones
    UNION ALL
    SELECT 'fact_cartera_creditos', count(*), [13, 14, 15, 16, 17], [
        count(*) FILTER (days_past_due < 0),
        count(*) FILTER (maturity_date < disbursement_date),
        count(*) FILTER (coalesce(
            5 * try_cast(outstanding_balance::VARCHAR AS DECIMAL(34, 18))
                > 6 * try_cast(original_amount::VARCHAR AS DECIMAL(34, 18)),
            outstanding_balance > 1.2 * original_amount
        ) AND NOT isnan(outstanding_balance)),
        count(*) FILTER (coalesce(isnan(interest_rate), true)),
        count(*) FILTER (dpd_bucket <>
        CASE WHEN days_past_due > 90 THEN 'Mayor_90' WHEN days_past_due > 60 THEN '61-90'
             WHEN days_past_due > 30 THEN '31-60' WHEN days_past_due > 0 THEN '1-30'
             WHEN days_past_due = 0 THEN 'Al_Dia' END)
    ]
    FROM fact_cartera_creditos
    UNION ALL
    SELECT 'fact_kpis_diarios', count(*), [18, 19, 20, 21], [
        count(*) FILTER (npl_ratio NOT BETWEEN 0 AND 1 AND NOT isnan(npl_ratio)),
        count(*) FILTER (total_portfolio = 0 AND new_disbursements > 0 AND NOT isnan(new_disbursements)),
        count(*) FILTER (yoy_portfolio_growth = 999.99),
        count(country_code) - count(*) FILTER (country_code IN (SELECT country_code FROM dim_paises))
    ]
    FROM fact_kpis_diarios
), per_rule AS (
    SELECT unnest(rules) AS rule_no, table_name, rows_checked, unnest(failures) AS rows_failed FROM counted
)
SELECT *, 1 - rows_failed / nullif(rows_checked, 0) AS pass_rate FROM per_rule
