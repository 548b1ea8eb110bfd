-- Passes per plate, without placeholders.
WITH reads AS (
    -- Stray bytes are F8 to FF, which UTF-8 never uses.
    SELECT puid, passed_at,
           decode(regexp_replace(hphm::VARCHAR, '\\xF[89A-F]', '\\xEF\\xBF\\xBD', 'g')::BLOB) AS plate
    FROM vehicle_passes
)
SELECT plate, count(*) AS passes
FROM reads
WHERE plate NOT IN ('', '-', '?', '无牌', '00000000', 'XXXXXXX', '11111111', '0', '车牌', '未知', '未识别', '无车牌')
GROUP BY plate
