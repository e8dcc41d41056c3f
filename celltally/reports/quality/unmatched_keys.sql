WITH listed AS (
    SELECT 'towers' AS list_name, towerid AS listed_key FROM towers
    UNION ALL SELECT 'subscribers', subscribernumber FROM subscribers
    UNION ALL SELECT 'websites', uri FROM websites
), mentioned AS (
    SELECT unnest(['towers', 'subscribers', 'websites']) AS list_name,
           unnest([towerid, fromnumber, uri]) AS missing_key,
           eventdate
    FROM history_records
)
SELECT list_name, missing_key, count(*) AS records, min(eventdate) AS first_seen, max(eventdate) AS last_seen,
       EXISTS (
           FROM listed l
           WHERE l.list_name = m.list_name AND lower(trim(listed_key, ' ')) = lower(trim(missing_key, ' '))
       ) AS near_match
FROM mentioned m
WHERE missing_key IS NOT NULL
  AND NOT EXISTS (FROM listed l WHERE l.list_name = m.list_name AND listed_key = missing_key)
GROUP BY list_name, missing_key
