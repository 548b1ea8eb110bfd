-- Ranks after ten iterations.
WITH RECURSIVE links AS (
    SELECT DISTINCT field[1] AS source, field[2] AS target
    FROM (SELECT regexp_extract_all(line, '[^\t-\r ]+') AS field FROM link_lines)
    WHERE len(field) >= 2
),
edges AS (
    SELECT source, target, count(*) OVER (PARTITION BY source) AS degree FROM links
),
ranks(iteration, page, page_rank) AS (
    SELECT DISTINCT 0, source, 1::DOUBLE FROM links
    UNION ALL
    SELECT iteration + 1, target, 0.15 + 0.85 * sum(page_rank / degree)
    FROM ranks JOIN edges ON page = source
    WHERE iteration < 10
    GROUP BY iteration, target
)
SELECT page, page_rank FROM ranks WHERE iteration = 10
