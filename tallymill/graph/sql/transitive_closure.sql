-- All pairs of pages joined by a path.
WITH RECURSIVE links AS (
    SELECT DISTINCT field[1] AS source, field[2] AS target
    FROM (SELECT regexp_extract_all(line, '[^\t-\r ]+') AS field FROM link_lines)
    WHERE len(field) >= 2
),
paths(source_page, target_page) AS (
    SELECT source, target FROM links
    UNION
    SELECT source_page, target FROM paths JOIN links ON target_page = source
)
SELECT source_page, target_page FROM paths
