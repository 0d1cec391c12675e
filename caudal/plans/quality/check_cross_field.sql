SELECT 'fact_transacciones' AS table_name, 'approved_zero' AS rule, row_id, amount AS observed,
    NULL::DOUBLE AS compared_with
FROM fact_transacciones WHERE amount = 0 AND status = 'Aprobada'
UNION ALL
SELECT 'fact_cartera_creditos', 'inflated_balance', row_id, outstanding_balance, original_amount
FROM fact_cartera_creditos WHERE coalesce(
    5 * try_cast(outstanding_balance::VARCHAR AS DECIMAL(34, 18))
        > 6 * try_cast(original_amount::VARCHAR AS DECIMAL(34, 18)),
    outstanding_balance > 1.2 * original_amount
) AND NOT isnan(outstanding_balance)
UNION ALL
SELECT 'fact_kpis_diarios', 'zero_portfolio', row_id, total_portfolio, new_disbursements
FROM fact_kpis_diarios WHERE total_portfolio = 0 AND new_disbursements > 0 AND NOT isnan(new_disbursements)
