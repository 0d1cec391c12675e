WITH numbered AS (
    SELECT row_id, row_number() OVER (ORDER BY transaction_date NULLS LAST, row_id) AS global_no,
        row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date NULLS LAST, row_id) AS customer_no
    FROM fact_transacciones
)
SELECT *, printf('TX-%08d', global_no) AS new_key FROM numbered
