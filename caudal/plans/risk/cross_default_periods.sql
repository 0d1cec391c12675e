WITH states AS (
    SELECT loan_id, DATE '2026-04-30' AS since, customer_id, days_past_due
    FROM fact_cartera_creditos
    QUALIFY row_id = max(row_id) OVER (PARTITION BY loan_id)
    UNION ALL
    SELECT loan_id, effective_date, CASE WHEN op <> 'D' THEN customer_id END, days_past_due
    FROM cambios_cartera
    WHERE effective_date > DATE '2026-04-30'
    QUALIFY row_number() OVER (PARTITION BY loan_id, effective_date ORDER BY change_id DESC) = 1
), lasting AS (
    -- Nothing changes after the horizon, so what holds on that day has no end.
    SELECT *, max(since) OVER () + 90 AS horizon, lead(since) OVER (PARTITION BY loan_id ORDER BY since) - 1 AS through
    FROM states
), loan_days AS (
    SELECT loan_id, customer_id, horizon, days_past_due > 90 AS defaulted,
        since + unnest(generate_series(0, coalesce(through, horizon) - since))::INT AS day
    FROM lasting
    WHERE customer_id IS NOT NULL AND days_past_due >= 0
), default_days AS (
    SELECT DISTINCT customer_id, day + unnest(generate_series(0, 90))::INT AS day
    FROM (SELECT DISTINCT customer_id, day FROM loan_days WHERE defaulted)
), spells AS (
    SELECT customer_id, day, min(day) OVER (PARTITION BY customer_id, island) AS default_since
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INT AS island FROM default_days)
), pulled AS (
    SELECT *, day - (row_number() OVER (PARTITION BY loan_id, customer_id ORDER BY day))::INT AS island
    FROM loan_days JOIN spells USING (customer_id, day)
    WHERE NOT defaulted
)
SELECT loan_id, customer_id, default_since, min(day) AS valid_from, nullif(max(day), horizon) + 1 AS valid_to
FROM pulled
GROUP BY loan_id, customer_id, default_since, island, horizon
