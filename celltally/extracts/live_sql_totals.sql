SELECT billingtype, count(*) AS event_count, sum(duration)::BIGINT AS total_duration, sum(bytes)::BIGINT AS total_bytes
FROM feed_records
GROUP BY billingtype
