WITH repaired AS (
    SELECT row_id, transaction_id, customer_id, branch_id, transaction_date, if(isnan(amount), NULL, amount) AS amount,
        coalesce(([label FOR label IN ['Débito', 'Crédito', 'Transferencia', 'Pago']
                   IF lower(label) = lower(trim(transaction_type, ' '))])[1], transaction_type) AS transaction_type,
        coalesce(([label FOR label IN ['Sucursal', 'App', 'ATM', 'Web', 'Corresponsal']
                   IF lower(label) = lower(trim(channel, ' '))])[1], channel) AS channel,
        coalesce(([label FOR label IN ['Aprobada', 'Rechazada', 'Pendiente']
                   IF lower(label) = lower(trim(status, ' '))])[1], status) AS status
    FROM fact_transacciones
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN row_id < max(row_id) OVER (PARTITION BY transaction_id) THEN 'superseded' END,
        CASE WHEN transaction_date IS NULL THEN 'missing_date' END,
        CASE WHEN (customer_id IN (SELECT customer_id FROM dim_clientes)) IS NOT TRUE THEN 'unknown_customer' END,
        CASE WHEN (branch_id IN (SELECT branch_id FROM dim_sucursales)) IS NOT TRUE THEN 'unknown_branch' END,
        CASE WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' END,
        CASE WHEN amount = 0 AND status = 'Aprobada' THEN 'approved_zero' END,
        CASE WHEN (status IN ['Aprobada', 'Rechazada', 'Pendiente']
            AND channel IN ['Sucursal', 'App', 'ATM', 'Web', 'Corresponsal']
            AND transaction_type IN ['Débito', 'Crédito', 'Transferencia', 'Pago']) IS NOT TRUE THEN 'bad_label' END
    ) AS reasons
    FROM repaired
)
SELECT * EXCLUDE reasons, reasons = '' AS kept, reasons FROM judged
