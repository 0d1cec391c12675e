SELECT 'dim_clientes' AS table_name, 'future_acquisition' AS rule, row_id, acquisition_date AS observed,
    DATE '2026-04-30' AS bound, (acquisition_date - DATE '2026-04-30')::INT AS days_off
FROM dim_clientes WHERE acquisition_date > DATE '2026-04-30'
UNION ALL
SELECT 'fact_cartera_creditos', 'maturity_before_disbursement', row_id, maturity_date,
    disbursement_date, (disbursement_date - maturity_date)::INT
FROM fact_cartera_creditos WHERE maturity_date < disbursement_date
