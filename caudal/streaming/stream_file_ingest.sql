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
            AND fields[4] IS NOT DISTINCT FROM try_cast(fields[4] AS DATE)::VARCHAR AS well_formed
    FROM (FROM csv_lines UNION ALL BY NAME FROM json_lines)
    WHERE raw_line <> 'transaction_id,customer_id,branch_id,transaction_date,amount,'
            || 'transaction_type,channel,product,currency,status'
)
SELECT file_name, count(*) FILTER (judged.well_formed) AS well_formed,
    count(*) FILTER (NOT judged.well_formed) AS malformed,
    coalesce(sum(try_cast(fields[5] AS DECIMAL(18, 2))) FILTER (judged.well_formed), 0)::DECIMAL(18, 2)
        AS total_amount
FROM judged
GROUP BY file_name
