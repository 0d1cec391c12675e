WITH loans AS (
    SELECT loan_id, customer_id, monthly_payment,
        greatest(disbursement_date, DATE '2026-04-30' - 364) AS begins,
        least(maturity_date - 1, DATE '2026-04-30') AS ends
    FROM fact_cartera_creditos
    QUALIFY row_id = max(row_id) OVER (PARTITION BY loan_id)
        AND customer_id IS NOT NULL AND disbursement_date IS NOT NULL AND maturity_date IS NOT NULL
), flows AS (
    SELECT customer_id, transaction_date, transaction_type, try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id) AND status = 'Aprobada'
)
SELECT loan_id, loans.customer_id, (ends - begins + 1)::INTEGER AS observed_days, count(money) AS transactions,
    coalesce(sum(money) FILTER (transaction_type = 'Crédito'), 0)::DECIMAL(18, 2) AS inflow,
    coalesce(sum(money) FILTER (transaction_type IN ('Débito', 'Transferencia', 'Pago')), 0)::DECIMAL(18, 2) AS outflow,
    CASE WHEN monthly_payment > 0 AND NOT isnan(monthly_payment)
        THEN inflow::DOUBLE / (monthly_payment * observed_days / 30) END AS cover
FROM loans
LEFT JOIN flows ON loans.customer_id = flows.customer_id AND transaction_date BETWEEN begins AND ends AND money > 0
WHERE begins <= ends
GROUP BY loan_id, loans.customer_id, begins, ends, monthly_payment
