SELECT partitionid, count(*) AS messages, min(sequencenumber) AS first_sequence, max(sequencenumber) AS last_sequence,
       sum(bytes)::BIGINT AS total_bytes
FROM feed_records
WHERE enqueuedtime >= (SELECT date_trunc('second', max(enqueuedtime)) - INTERVAL 6 HOUR FROM feed_messages)
GROUP BY partitionid
