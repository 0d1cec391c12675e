WITH winners AS (
    SELECT * FROM cambios_cartera
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY effective_date DESC, change_id DESC) = 1
), book AS (
    SELECT * FROM winners WHERE op <> 'D'
    UNION ALL BY NAME
    SELECT * FROM fact_cartera_creditos ANTI JOIN winners USING (loan_id)
)
SELECT loan_id, customer_id, product_type, disbursement_date, maturity_date,
    if(isnan(original_amount), NULL, original_amount) AS original_amount,
    if(isnan(outstanding_balance), NULL, outstanding_balance) AS outstanding_balance,
    if(isnan(monthly_payment), NULL, monthly_payment) AS monthly_payment, days_past_due, dpd_bucket, status,
    if(isnan(interest_rate), NULL, interest_rate) AS interest_rate, country_code, change_id AS last_change_id
FROM book
