WITH RECURSIVE neighbours AS (
    SELECT src, dst FROM contact_links INTERSECT SELECT dst, src FROM contact_links
), known AS (
    SELECT DISTINCT 0 AS step, subscribernumber AS id, 0 AS hops, subscribernumber AS origin
    FROM fraud_cases
    WHERE fraud AND subscribernumber != ''
    UNION ALL
    SELECT step + 1, id, min(hops), first(origin ORDER BY hops, origin)
    FROM (FROM known UNION ALL SELECT step, dst, hops + 1, origin FROM known JOIN neighbours ON id = src)
    WHERE EXISTS (FROM known WHERE hops = step)
    GROUP BY step, id
)
SELECT id AS phone_number, hops, origin AS nearest_fraud FROM known WHERE hops = step
