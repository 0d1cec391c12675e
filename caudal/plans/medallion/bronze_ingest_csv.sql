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
), judged AS (
    SELECT *,
        fields IS NOT NULL AND amount_ok
            AND fields[4] IS NOT DISTINCT FROM try_cast(fields[4] AS DATE)::VARCHAR AS well_formed,
        if(well_formed, fields, NULL) AS record
    FROM csv_lines
)
SELECT file_name, batch_date,
    record[1] AS transaction_id, record[2] AS customer_id, record[3] AS branch_id,
    record[4]::DATE AS transaction_date, record[5]::DOUBLE AS amount, record[6] AS transaction_type,
    record[7] AS channel, record[8] AS product, record[9] AS currency, record[10] AS status,
    if(well_formed, NULL, raw_line) AS corrupt_record
FROM judged
