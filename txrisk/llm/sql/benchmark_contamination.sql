WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS n, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item, least(len(w), 10) AS width,
        unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS words
    FROM texts WHERE is_item AND len(w) > 0
), ahead AS (
    SELECT n, first, list(word) OVER (PARTITION BY n ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT n, unnest(w) AS word, generate_subscripts(w, 1) AS first FROM texts WHERE NOT is_item)
), runs AS (
    SELECT n, first, array_to_string(ten[:width], ' ') AS words
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ten)
), hits AS (
    SELECT n, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT n, item, unnest(range(first, first + width)) AS place FROM runs JOIN windows USING (words))
    GROUP BY n
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.n = texts.n WHERE NOT is_item
