-- The weightless blank row keeps the columns of an empty table.
WITH blank AS (
    SELECT NULL::BIGINT AS row_id
), typed AS (
    SELECT 'dim_clientes' AS table_name, (row_id IS NOT NULL)::INT AS weight,
        [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM (FROM dim_clientes UNION ALL BY NAME FROM blank)
    UNION ALL BY NAME
    SELECT 'dim_sucursales' AS table_name, (row_id IS NOT NULL)::INT AS weight,
        [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM (FROM dim_sucursales UNION ALL BY NAME FROM blank)
    UNION ALL BY NAME
    SELECT 'fact_transacciones' AS table_name, (row_id IS NOT NULL)::INT AS weight,
        [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM (FROM fact_transacciones UNION ALL BY NAME FROM blank)
    UNION ALL BY NAME
    SELECT 'fact_cartera_creditos' AS table_name, (row_id IS NOT NULL)::INT AS weight,
        [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM (FROM fact_cartera_creditos UNION ALL BY NAME FROM blank)
    UNION ALL BY NAME
    SELECT 'fact_kpis_diarios' AS table_name, (row_id IS NOT NULL)::INT AS weight,
        [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
    FROM (FROM fact_kpis_diarios UNION ALL BY NAME FROM blank)
), cells AS (
    UNPIVOT typed ON COLUMNS(* EXCLUDE (table_name, weight)) INTO NAME column_name VALUE cell
), frequencies AS (
    SELECT table_name, column_name, cell[1] AS kind,
        CASE WHEN cell[1] <> 'DOUBLE' THEN cell[2] WHEN cell[2] = '-0.0' THEN '0.0'
             WHEN cell[2] NOT LIKE '%nan' THEN cell[2] END AS content,
        sum(weight)::BIGINT AS n
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (content IS NULL), 0)::BIGINT AS missing,
    count(content) AS distinct_values,
    coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count,
    min(try_cast(content AS DOUBLE)) FILTER (kind IN ('BIGINT', 'DOUBLE')) AS min_number,
    max(try_cast(content AS DOUBLE)) FILTER (kind IN ('BIGINT', 'DOUBLE')) AS max_number,
    min(try_cast(content AS DATE)) FILTER (kind = 'DATE') AS min_date,
    max(try_cast(content AS DATE)) FILTER (kind = 'DATE') AS max_date,
    (max(length(content)) FILTER (kind = 'VARCHAR'))::INT AS max_length
FROM frequencies
GROUP BY table_name, column_name
