WITH termed AS (
    SELECT loan_id, if(isnan(original_amount), NULL, original_amount) AS principal,
        (maturity_date - disbursement_date) / 30 AS term_months,
        least(1, greatest(0, (DATE '2026-04-30' - disbursement_date) / (maturity_date - disbursement_date)))
            AS elapsed
    FROM fact_cartera_creditos
    WHERE maturity_date > disbursement_date
)
SELECT loan_id, term_months, elapsed, principal * (1 - elapsed) AS scheduled_balance,
    principal / term_months AS scheduled_payment
FROM fact_cartera_creditos LEFT JOIN termed USING (loan_id)
