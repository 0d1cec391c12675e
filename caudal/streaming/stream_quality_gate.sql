WITH judged AS (
    SELECT row_id, transaction_id, load_date, concat_ws(',',
        CASE WHEN amount = 0 AND status = 'Aprobada' THEN 'approved_zero' END,
        CASE WHEN transaction_date IS NULL THEN 'missing_date' END,
        CASE WHEN customer_id IS NOT NULL AND NOT EXISTS (FROM dim_clientes c WHERE c.customer_id = t.customer_id)
             THEN 'unknown_customer' END,
        CASE WHEN branch_id IS NOT NULL AND NOT EXISTS (FROM dim_sucursales b WHERE b.branch_id = t.branch_id)
             THEN 'unknown_branch' END,
        CASE WHEN amount < 0 THEN 'negative_amount' END
    ) AS reasons
    FROM fact_transacciones t
)
SELECT * FROM judged WHERE reasons <> ''
