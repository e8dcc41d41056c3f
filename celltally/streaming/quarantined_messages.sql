SELECT partitionid, sequencenumber, enqueuedtime, partitionkey,
       CASE
           WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
           WHEN json_type(try_cast(try(decode(body)) AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
           WHEN eventdate IS NULL THEN 'no_event_time'
           WHEN coalesce(fromnumber, '') = '' THEN 'no_caller'
           WHEN coalesce(billingtype, '') NOT IN ('call', 'sms', 'data') THEN 'unknown_type'
           WHEN billingtype = 'call' AND coalesce(duration, -1) < 0 THEN 'bad_measure'
           WHEN billingtype = 'data' AND coalesce(bytes, -1) < 0 THEN 'bad_measure'
       END AS reason,
       octet_length(body) AS body_bytes
FROM feed_records
WHERE reason IS NOT NULL
