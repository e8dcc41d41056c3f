WITH split AS MATERIALIZED (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id, size,
           unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS phrase
    FROM (SELECT *, least(len(words), 13) AS size FROM split WHERE item_id IS NOT NULL AND len(words) > 0)
), stretches AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
           unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM split WHERE item_id IS NULL)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
