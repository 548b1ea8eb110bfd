-- Countries numbered by frequency.
WITH countries AS (
    SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::INT AS country_no
    FROM labeled_points
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT point_id, country_no, country AS restored FROM labeled_points LEFT JOIN countries USING (country)
