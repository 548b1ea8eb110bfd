-- Countries as indicators, without the last.
WITH countries AS (
    SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::INT AS country_no,
           count(*) OVER () AS size
    FROM labeled_points
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT point_id, country_no, [(i = country_no)::DOUBLE FOR i IN range(size - 1)] AS indicators
FROM labeled_points JOIN countries USING (country)
