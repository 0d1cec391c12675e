WITH csv_fields AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),){10}') THEN
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
         FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1)]
    END AS fields
    FROM raw_transacciones
    WHERE file_name LIKE '%.csv' AND raw_line <> ''
        AND raw_line <> 'transaction_id,customer_id,branch_id,transaction_date,amount,'
            || 'transaction_type,channel,product,currency,status'
), csv_lines AS (
    SELECT *, coalesce(regexp_full_match(fields[5], '-?\d+(\.\d+)?'), true) AS amount_ok FROM csv_fields
), json_objects AS (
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
        if(well_formed, fields, NULL) AS record
    FROM (FROM csv_lines UNION ALL BY NAME FROM json_lines)
), records AS (
    SELECT record[1] AS transaction_id, record[2] AS customer_id, record[3] AS branch_id,
        record[4]::DATE AS transaction_date, record[5]::DOUBLE AS amount, record[6] AS transaction_type,
        record[7] AS channel, record[8] AS product, record[9] AS currency, record[10] AS status,
        file_name AS source_file
    FROM judged
    WHERE transaction_id <> '' AND transaction_date IS NOT NULL AND amount > 0
        AND record[2] IN (SELECT customer_id FROM dim_clientes)
    QUALIFY row_number() OVER (PARTITION BY record[1] ORDER BY batch_date DESC, file_name DESC, line_id DESC) = 1
), started AS (
    SELECT * EXCLUDE (row_id, load_date) REPLACE (if(isnan(amount), NULL, amount) AS amount)
    FROM fact_transacciones
    QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id)
), confirmed AS (
    SELECT * EXCLUDE (source_file) FROM records INTERSECT FROM started
)
SELECT *, CASE
    WHEN transaction_id IN (SELECT transaction_id FROM confirmed) THEN 'confirmed'
    WHEN transaction_id IN (SELECT transaction_id FROM started) THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM records
UNION ALL
SELECT *, NULL, 'untouched' FROM started ANTI JOIN records USING (transaction_id)
