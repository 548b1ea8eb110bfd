-- Events by the remainder of their id.
SELECT (event_id % 10)::INT AS remainder, count(*) AS occurrences FROM events GROUP BY ALL
