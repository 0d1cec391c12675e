WITH arrivals AS (
    SELECT transaction_id, load_date AS day, row_id,
        coalesce(if(status = 'Aprobada', try_cast(amount::VARCHAR AS DECIMAL(18, 2)), NULL), 0) AS booked
    FROM fact_transacciones
    UNION ALL BY NAME
    SELECT DISTINCT transaction_id, posted_at::DATE + 1 AS day, entry_id, amount AS posted
    FROM core_movimientos
    WHERE transaction_id IS NOT NULL
), gaps AS (
    SELECT DISTINCT transaction_id, day,
        coalesce(arg_max(booked, row_id) OVER so_far, 0) - coalesce(sum(posted) OVER so_far, 0) AS gap
    FROM arrivals
    WINDOW so_far AS (PARTITION BY transaction_id ORDER BY day)
), turns AS (
    SELECT *, lag(gap, 1, 0) OVER days AS gap_before, arg_max(gap, day) OVER (PARTITION BY transaction_id) AS final_gap
    FROM gaps
    WINDOW days AS (PARTITION BY transaction_id ORDER BY day)
    QUALIFY (abs(gap) > 0.01) <> (abs(gap_before) > 0.01)
)
SELECT transaction_id, day AS opened_on, lead(day) OVER days AS cleared_on, gap::DECIMAL(18, 2) AS opening_gap,
    coalesce(lead(gap_before) OVER days, final_gap)::DECIMAL(18, 2) AS last_gap,
    (coalesce(cleared_on, (SELECT max(day) FROM arrivals)) - day)::INT AS days_open
FROM turns
WINDOW days AS (PARTITION BY transaction_id ORDER BY day)
QUALIFY abs(gap) > 0.01
