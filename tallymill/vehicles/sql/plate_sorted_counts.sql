-- The first ten non-blank plates by first part descending, then second part.
WITH reads AS (
    -- Stray bytes are F8 to FF, which UTF-8 never uses.
    SELECT puid, passed_at,
           decode(regexp_replace(hphm::VARCHAR, '\\xF[89A-F]', '\\xEF\\xBF\\xBD', 'g')::BLOB) AS plate
    FROM vehicle_passes
),
counts AS (
    SELECT plate, count(*) AS passes FROM reads WHERE regexp_matches(plate, '[^\x00-\x20]') GROUP BY plate
)
SELECT row_number() OVER (ORDER BY split_part(plate, ' ', 1) DESC, split_part(plate, ' ', 2), plate)::INT AS place,
       plate, passes
FROM counts
QUALIFY place <= 10
