SELECT partitionid, count(*) AS messages, min(sequencenumber) AS first_sequence, max(sequencenumber) AS last_sequence,
       sum(bytes)::BIGINT AS total_bytes
FROM feed_records
GROUP BY partitionid
