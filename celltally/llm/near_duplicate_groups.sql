WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest(list_transform(
               range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i : i + 4], ' ')
           )) AS shingle
    FROM split
    WHERE len(words) > 0
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, there FROM reach JOIN links ON reached = here
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
