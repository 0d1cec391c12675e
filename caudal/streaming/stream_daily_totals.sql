WITH dated AS (
    SELECT *, load_date - transaction_date > 7 AS late,
        if(status = 'Aprobada', try_cast(amount::VARCHAR AS DECIMAL(18, 2)), NULL) AS approved
    FROM fact_transacciones
    WHERE transaction_date IS NOT NULL
)
SELECT transaction_date, channel, count(*) FILTER (NOT late) AS transactions,
    count(*) FILTER (NOT late AND status = 'Rechazada') AS rejected,
    coalesce(sum(approved) FILTER (NOT late), 0)::DECIMAL(18, 2) AS approved_amount,
    count(*) FILTER (late) AS late_rows,
    coalesce(sum(approved) FILTER (late), 0)::DECIMAL(18, 2) AS late_approved_amount
FROM dated
GROUP BY transaction_date, channel
