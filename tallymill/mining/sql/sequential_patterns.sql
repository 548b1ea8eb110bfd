-- Sequences of up to five products that half of the shoppers have, from every place a pattern can end.
WITH RECURSIVE baskets AS (
    SELECT shopper_id, row_number() OVER (ORDER BY bought_at, basket_id) AS place, line
    FROM basket_lines
    WHERE shopper_id IS NOT NULL AND bought_at IS NOT NULL AND trim(line, ' ') <> ''
),
purchases AS (
    SELECT *
    FROM (SELECT DISTINCT shopper_id, place, unnest(regexp_extract_all(line, '[^ ]+')) AS product FROM baskets)
    QUALIFY 2 * count(DISTINCT shopper_id) OVER (PARTITION BY product)
        >= (SELECT count(DISTINCT shopper_id) FROM baskets)
),
endings(shopper_id, place, product, pattern_text, total_products) AS (
    SELECT shopper_id, place, product, product, 1 FROM purchases
    UNION ALL
    SELECT *
    FROM (
        SELECT DISTINCT shopper_id, bought.place, bought.product,
               pattern_text || if(bought.place = endings.place, ' ', ' > ') || bought.product AS longer,
               total_products + 1
        FROM endings JOIN purchases AS bought USING (shopper_id)
        WHERE (bought.place, bought.product) > (endings.place, endings.product) AND total_products < 5
    )
    QUALIFY 2 * count(DISTINCT shopper_id) OVER (PARTITION BY longer)
        >= (SELECT count(DISTINCT shopper_id) FROM baskets)
)
SELECT pattern_text, total_products, count(DISTINCT shopper_id) AS shoppers FROM endings GROUP BY ALL
