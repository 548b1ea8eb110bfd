-- The documents that hold 80% or more of the distinct 5-word shingles of a benchmark item.
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM benchmark
), item_shingles AS (
    SELECT DISTINCT item_id, words AS item, width, array_to_string(words[start : start + width - 1], ' ') AS shingle
    FROM (SELECT *, least(len(words), 5) AS width, unnest(range(1, len(words) - least(len(words), 5) + 2)) AS start
          FROM items WHERE len(words) > 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, item) AS item_shingles FROM item_shingles
), texts AS (
    SELECT DISTINCT doc_id, md5(text) AS version, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, version, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), openings AS (
    SELECT doc_id, version, list(word) OVER next_five AS ahead
    FROM placed
    WINDOW next_five AS (PARTITION BY doc_id, version ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), shingles AS (
    SELECT DISTINCT doc_id, version, array_to_string(ahead[:width], ' ') AS shingle
    FROM openings JOIN (SELECT DISTINCT width FROM item_shingles) ON len(ahead) >= width
)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN sized USING (shingle)
GROUP BY doc_id, version, item_id, item, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
