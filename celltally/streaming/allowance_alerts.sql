WITH running AS (
    SELECT fromnumber, enqueuedtime::DATE AS usage_day, enqueuedtime,
           sum(bytes) OVER (PARTITION BY fromnumber, enqueuedtime::DATE ORDER BY enqueuedtime) AS used
    FROM feed_records
    WHERE billingtype = 'data' AND fromnumber != '' AND bytes > 0
)
SELECT fromnumber, usage_day, level_percent, min(enqueuedtime) AS alert_time
FROM (SELECT *, unnest([50, 80, 100]) AS level_percent FROM running)
WHERE used * 100 >= 204800 * level_percent
GROUP BY ALL
