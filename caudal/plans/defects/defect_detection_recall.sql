WITH judged AS (
    SELECT amount > 0 AND NOT isnan(amount) AS positive, [
        (amount = 0 AND status = 'Aprobada') IS TRUE,
        transaction_date IS NULL,
        customer_id IS NOT NULL AND NOT EXISTS (FROM dim_clientes c WHERE c.customer_id = t.customer_id),
        (amount < 0) IS TRUE
    ] AS fails
    FROM fact_transacciones t
), good AS (
    SELECT * FROM judged WHERE positive AND NOT list_bool_or(fails)
), rules(position, rule, wanted, taken_before) AS (
    VALUES (1, 'approved_zero', 150, 0), (2, 'missing_date', 30, 150),
        (3, 'unknown_customer', 60, 180), (4, 'negative_amount', 25, 240)
), counted AS (
    SELECT rule, (SELECT count(*) FROM judged WHERE fails[position]) AS failing_before,
        least(wanted, greatest((SELECT count(*) FROM good) - taken_before, 0)) AS planted
    FROM rules
)
SELECT rule, failing_before, planted, planted AS detected, failing_before + planted AS failing_after FROM counted
