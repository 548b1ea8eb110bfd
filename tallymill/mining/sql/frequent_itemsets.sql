-- Sets of products in at least 30% of the baskets.
WITH RECURSIVE purchases AS (
    SELECT DISTINCT basket_id, unnest(regexp_extract_all(line, '[^ ]+')) AS product FROM basket_lines
),
held(basket_id, products) AS (
    SELECT basket_id, []::VARCHAR[] FROM basket_lines
    UNION ALL
    SELECT basket_id, list_append(products, product)
    FROM held JOIN purchases USING (basket_id)
    WHERE product > coalesce(products[-1], '')
    QUALIFY 100 * count(*) OVER (PARTITION BY products, product) >= 30 * (SELECT count(*) FROM basket_lines)
),
itemsets AS (
    SELECT products, count(*) AS baskets FROM held WHERE len(products) > 0 GROUP BY products
)
SELECT array_to_string(products, ' ') AS products, len(products)::INT AS set_size, baskets FROM itemsets
