WITH calls AS (
    SELECT date_trunc('hour', eventdate) AS hour_start, fromnumber, coalesce(duration, 0) AS warm, 0 AS cold
    FROM feed_records WHERE billingtype = 'call'
    UNION ALL
    SELECT folder_hour, fromnumber, 0, coalesce(duration, 0)
    FROM archive_records WHERE billingtype = 'call'
)
SELECT hour_start, fromnumber, sum(warm)::BIGINT AS warm_duration, sum(cold)::BIGINT AS cold_duration,
       cold_duration - warm_duration AS difference
FROM calls
LEFT JOIN subscribers ON fromnumber = subscribernumber
WHERE hour_start IN (SELECT date_trunc('hour', enqueuedtime) FROM feed_messages)
  AND hour_start IN (SELECT folder_hour FROM archive_messages)
GROUP BY hour_start, fromnumber
HAVING difference != 0
