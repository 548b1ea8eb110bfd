-- clicked ~ country + hour_of_day
WITH points AS (
    SELECT * FROM labeled_points WHERE clicked IS NOT NULL AND isfinite(hour_of_day)
),
countries AS (
    SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::INT AS country_no,
           count(*) OVER () AS size
    FROM points
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT point_id, clicked::DOUBLE AS label,
       list_append([(i = country_no)::DOUBLE FOR i IN range(size - 1)], hour_of_day) AS features
FROM points JOIN countries USING (country)
