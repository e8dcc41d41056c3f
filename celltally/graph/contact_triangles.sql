WITH pairs AS (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM contact_links
), corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS id
    FROM pairs a
    JOIN pairs b ON b.low = a.high
    JOIN pairs c ON c.low = a.low AND c.high = b.high
)
SELECT id AS phone_number, contacts, coalesce(closed, 0) AS triangles,
       triangles / nullif(contacts * (contacts - 1) / 2, 0) AS clustering
FROM (SELECT id, count(*) AS contacts FROM (SELECT unnest([low, high]) AS id FROM pairs) GROUP BY id)
LEFT JOIN (SELECT id, count(*) AS closed FROM corners GROUP BY id) USING (id)
