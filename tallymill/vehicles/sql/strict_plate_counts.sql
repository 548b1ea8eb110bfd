-- Passes per plate that is no part of a placeholder.
WITH reads AS (
    -- Stray bytes are F8 to FF, which UTF-8 never uses.
    SELECT puid, passed_at,
           decode(regexp_replace(hphm::VARCHAR, '\\xF[89A-F]', '\\xEF\\xBF\\xBD', 'g')::BLOB) AS plate
    FROM vehicle_passes
),
placeholders(placeholder) AS (
    SELECT unnest(['-', '?', '无牌', '00000000', 'XXXXXXX', '11111111', '0', '车牌', '未知', '未识别', '无车牌'])
)
SELECT plate, count(*) AS passes
FROM reads ANTI JOIN placeholders ON contains(placeholder, plate)
WHERE plate IS NOT NULL
GROUP BY plate
