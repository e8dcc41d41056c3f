SELECT strftime(enqueuedtime, '%Y%m%d%H') AS hour_key,
       partitionid,
       strftime(enqueuedtime, '%Y/%m/%d/%H') AS hour_path,
       year(enqueuedtime)::INTEGER AS "Year", month(enqueuedtime)::INTEGER AS "Month",
       day(enqueuedtime)::INTEGER AS "Day", hour(enqueuedtime)::INTEGER AS "Hour",
       count(*) AS messages,
       count(*) - count(body) AS null_bodies,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes,
       min(sequencenumber) AS first_sequence,
       max(sequencenumber) AS last_sequence
FROM feed_messages
GROUP BY ALL
