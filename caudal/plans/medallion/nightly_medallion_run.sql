WITH customers AS (
    SELECT * FROM dim_clientes
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), csv_fields AS (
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
), silver AS (
    SELECT record[4]::DATE AS transaction_date, country_code, record[5]::DOUBLE AS amount, record[10] AS status
    FROM judged JOIN customers ON customer_id = record[2]
    WHERE record[1] <> '' AND transaction_date IS NOT NULL AND amount > 0 AND amount < 1e26
    QUALIFY row_number() OVER (PARTITION BY record[1] ORDER BY batch_date DESC, line_id DESC) = 1
)
SELECT transaction_date, country_code, count(*) AS transactions,
    count(*) FILTER (status = 'Aprobada') AS approved,
    coalesce(sum(amount) FILTER (status = 'Aprobada'), 0) AS approved_amount
FROM silver
GROUP BY transaction_date, country_code
