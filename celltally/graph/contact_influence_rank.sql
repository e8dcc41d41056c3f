WITH RECURSIVE numbers AS (
    SELECT id, count(*) FILTER (NOT outgoing) AS in_contacts, count(*) FILTER (outgoing) AS out_contacts,
           count(*) OVER () AS n
    FROM (SELECT unnest([src, dst]) AS id, unnest([true, false]) AS outgoing FROM contact_links)
    GROUP BY id
), ranks AS (
    SELECT 0 AS step, id, in_contacts, out_contacts, 1 / n AS score FROM numbers
    UNION ALL
    SELECT (SELECT max(step) FROM ranks) + 1, id, in_contacts, out_contacts,
           0.15::DOUBLE / n + 0.85::DOUBLE * (
               coalesce(received, 0) + (SELECT coalesce(sum(score), 0) FROM ranks WHERE out_contacts = 0) / n
           )
    FROM numbers
    LEFT JOIN (
        SELECT dst AS id, sum(score / out_contacts) AS received
        FROM contact_links
        JOIN ranks ON ranks.id = src
        GROUP BY dst
    ) USING (id)
    WHERE (SELECT max(step) FROM ranks) < 20
)
SELECT id AS phone_number, score, in_contacts, out_contacts FROM ranks WHERE step = 20
