WITH json_objects AS (
    SELECT *, CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS object
    FROM raw_transacciones
    WHERE file_name LIKE '%.jsonl' AND raw_line <> ''
), json_lines AS (
    SELECT *,
        object ->> ['transaction_id', 'customer_id', 'branch_id', 'transaction_date', 'amount',
                    'transaction_type', 'channel', 'product', 'currency', 'status'] AS fields,
        coalesce(json_type(object, 'amount'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS amount_ok
    FROM json_objects
), judged AS (
    SELECT *,
        fields IS NOT NULL AND amount_ok
            AND fields[4] IS NOT DISTINCT FROM try_cast(fields[4] AS DATE)::VARCHAR AS well_formed,
        if(well_formed, fields, NULL) AS record,
        [name FOR name IN json_keys(object) IF name NOT IN (
            'transaction_id', 'customer_id', 'branch_id', 'transaction_date', 'amount',
            'transaction_type', 'channel', 'product', 'currency', 'status')] AS extra
    FROM json_lines
)
SELECT file_name, batch_date,
    record[1] AS transaction_id, record[2] AS customer_id, record[3] AS branch_id,
    record[4]::DATE AS transaction_date, record[5]::DOUBLE AS amount, record[6] AS transaction_type,
    record[7] AS channel, record[8] AS product, record[9] AS currency, record[10] AS status,
    if(well_formed, coalesce(array_to_string(list_sort(extra), ','), ''), NULL) AS extra_keys,
    if(well_formed, NULL, raw_line) AS corrupt_record
FROM judged
