-- Mean precision, NDCG and average precision of ranked lists.
WITH lists AS (
    SELECT list_distinct(relevant_items) AS relevant,
           list_filter(ranked_items, lambda item, i: item IS NOT NULL AND list_position(ranked_items, item) = i)
               AS ranked
    FROM scored_cases
    WHERE relevant_items IS NOT NULL AND ranked_items IS NOT NULL
),
judged AS (
    SELECT len(relevant) AS r, [i FOR i IN range(1, len(ranked) + 1) IF list_contains(relevant, ranked[i])] AS hits
    FROM lists
),
measured AS (
    SELECT k, len([i FOR i IN hits IF i <= k]) / k AS precision_value,
           coalesce(list_sum([1 / log2(i + 1) FOR i IN hits IF i <= k])
                    / list_sum([1 / log2(i + 2) FOR i IN range(least(r, k))]), 0) AS ndcg,
           coalesce(list_sum(list_transform(hits, lambda i, found: found / i)) / r, 0) AS average_precision
    FROM (SELECT *, unnest([1, 3, 5]) AS k FROM judged)
)
SELECT k, count(ndcg) AS cases, avg(precision_value) AS mean_precision, avg(ndcg) AS mean_ndcg,
       avg(average_precision) AS mean_average_precision
FROM (SELECT unnest([1, 3, 5]) AS k) LEFT JOIN measured USING (k)
GROUP BY k
