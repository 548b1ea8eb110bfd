-- The ten most frequent readable plates per device and day.
WITH reads AS (
    -- Stray bytes are F8 to FF, which UTF-8 never uses.
    SELECT puid, passed_at,
           decode(regexp_replace(hphm::VARCHAR, '\\xF[89A-F]', '\\xEF\\xBF\\xBD', 'g')::BLOB) AS plate
    FROM vehicle_passes
),
counts AS (
    SELECT puid AS device, passed_at::DATE AS pass_date, plate, count(*) AS passes
    FROM reads
    WHERE puid IS NOT NULL AND passed_at IS NOT NULL
      AND plate NOT IN ('', '-', '?', '无牌', '00000000', 'XXXXXXX', '11111111', '0', '车牌', '未知', '未识别', '无车牌')
    GROUP BY ALL
)
SELECT device, pass_date,
       row_number() OVER (PARTITION BY device, pass_date ORDER BY passes DESC, plate)::INT AS place,
       plate, passes
FROM counts
QUALIFY place <= 10
