WITH objects AS (
    SELECT DISTINCT ON (partitionid, sequencenumber) *, try_cast(try(decode(body)) AS JSON) AS doc
    FROM feed_messages
    WHERE json_type(doc) = 'OBJECT'
), entries AS (
    SELECT *, json_extract(doc, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) AS json_value
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS json_key FROM objects)
)
SELECT json_key,
       CASE
           WHEN json_type(json_value) = 'VARCHAR' THEN 'string'
           WHEN regexp_full_match(json_value::VARCHAR, '-?\d+') THEN 'integer'
           WHEN json_type(json_value) = 'DOUBLE' THEN 'decimal'
           ELSE lower(json_type(json_value))
       END AS json_type,
       json_key IN ('towerId', 'eventDate', 'imei', 'fromNumber', 'toNumber', 'billingType',
                    'duration', 'bytes', 'protocol', 'port', 'uri', 'cost') AS in_schema,
       count(*) AS messages,
       count(DISTINCT partitionkey) AS senders,
       min(enqueuedtime) AS first_seen,
       max(enqueuedtime) AS last_seen
FROM entries
GROUP BY ALL
