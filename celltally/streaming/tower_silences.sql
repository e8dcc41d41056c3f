SELECT partitionkey, enqueuedtime AS silent_from,
       lead(enqueuedtime) OVER (PARTITION BY partitionkey ORDER BY enqueuedtime) AS silent_until
FROM (SELECT DISTINCT partitionkey, enqueuedtime FROM feed_messages WHERE partitionkey IS NOT NULL)
QUALIFY coalesce(silent_until, max(enqueuedtime) OVER ()) > silent_from + INTERVAL 600 SECOND
