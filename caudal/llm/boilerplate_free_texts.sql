WITH pages AS (
    SELECT DISTINCT source, [line FOR line, place IN lines IF place = list_position(lines, line)] AS lines
    FROM (
        SELECT source,
            [line FOR line IN string_split(coalesce(text, ''), chr(10))
             IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    )
), shares AS (
    SELECT source, line, count(*) AS pages, count(*) / any_value(site_pages) AS share
    FROM (
        SELECT source, site_pages, unnest(lines) AS line
        FROM (SELECT *, count(*) OVER (PARTITION BY source) AS site_pages FROM pages)
    )
    GROUP BY source, line
), boilerplate AS (
    SELECT source, list(line) AS listed FROM shares WHERE pages >= 3 AND share > 0.01 GROUP BY source
), cleaned AS (
    SELECT d.*, string_split(coalesce(text, ''), chr(10)) AS lines,
        [line FOR line IN lines IF NOT list_contains(coalesce(listed, []), line)] AS kept
    FROM documents d LEFT JOIN boilerplate b ON d.source IS NOT DISTINCT FROM b.source
)
SELECT doc_id, source, if(text IS NULL, NULL, coalesce(array_to_string(kept, chr(10)), '')) AS text,
    len(lines) - len(kept) AS n_removed_lines
FROM cleaned
