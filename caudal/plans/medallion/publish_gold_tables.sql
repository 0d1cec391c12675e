WITH missing AS (
    SELECT 'dim_clientes' AS table_name, count(*) AS row_count, coalesce(count_if(
        COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'), 0)
    FROM dim_clientes
    UNION ALL BY NAME
    SELECT 'dim_sucursales' AS table_name, count(*) AS row_count, coalesce(count_if(
        COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'), 0)
    FROM dim_sucursales
    UNION ALL BY NAME
    SELECT 'fact_transacciones' AS table_name, count(*) AS row_count, coalesce(count_if(
        COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'), 0)
    FROM fact_transacciones
    UNION ALL BY NAME
    SELECT 'fact_cartera_creditos' AS table_name, count(*) AS row_count, coalesce(count_if(
        COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'), 0)
    FROM fact_cartera_creditos
    UNION ALL BY NAME
    SELECT 'fact_kpis_diarios' AS table_name, count(*) AS row_count, coalesce(count_if(
        COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'), 0)
    FROM fact_kpis_diarios
), per_column AS (
    UNPIVOT missing ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE cells
)
SELECT table_name, row_count, count(*)::INT AS column_count, sum(cells)::BIGINT AS null_cells
FROM per_column
GROUP BY table_name, row_count
