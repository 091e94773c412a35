WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(10, len(words)) AS width FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, item_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM placed
), phrases AS (
    SELECT doc_id, item_id, place, width, array_to_string(next[:width], ' ') AS phrase
    FROM ahead JOIN widths ON width <= len(next) AND (item_id IS NULL OR width = least(10, n))
), hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM phrases d JOIN phrases b ON d.phrase = b.phrase AND d.item_id IS NULL AND b.item_id IS NOT NULL
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE item_id IS NULL
