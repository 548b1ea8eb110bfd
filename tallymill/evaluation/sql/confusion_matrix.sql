-- Cases per ordered pair of classes, zeros included.
WITH pairs AS (
    SELECT true_class, predicted_class FROM scored_cases WHERE true_class IS NOT NULL AND predicted_class IS NOT NULL
),
classes(class) AS (
    SELECT true_class FROM pairs UNION SELECT predicted_class FROM pairs
)
SELECT actual.class AS true_class, called.class AS predicted_class,
       (SELECT count(*) FROM pairs WHERE pairs.true_class = actual.class AND pairs.predicted_class = called.class)
           AS cases
FROM classes AS actual, classes AS called
