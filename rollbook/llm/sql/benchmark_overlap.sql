WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS number,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), item_windows AS (
    SELECT coalesce(id::VARCHAR, '') AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[start:start + 9], ' ') FOR start IN range(1, greatest(len(words) - 8, 2))])
               AS wording
    FROM worded
    WHERE is_item AND len(words) > 0
), doc_windows AS (
    SELECT number, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[start:start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)])
               AS wording
    FROM worded, (SELECT DISTINCT width FROM item_windows)
    WHERE NOT is_item
), hit_words AS (
    SELECT number, item_id, unnest(range(place, place + width)) AS word
    FROM doc_windows JOIN item_windows USING (width, wording)
), hits AS (
    SELECT number, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (number)
WHERE NOT is_item
