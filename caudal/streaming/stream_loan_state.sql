SELECT loan_id, change_id, effective_date, op = 'D' AS deleted,
    if(op = 'D', NULL, if(isnan(c.outstanding_balance), NULL, c.outstanding_balance)) AS outstanding_balance,
    if(op = 'D', NULL, c.days_past_due) AS days_past_due,
    count(*) OVER (PARTITION BY loan_id) AS changes,
    max(c.days_past_due) OVER (PARTITION BY loan_id) AS worst_days_past_due
FROM (SELECT DISTINCT * FROM cambios_cartera) c
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY effective_date DESC, change_id DESC) = 1
