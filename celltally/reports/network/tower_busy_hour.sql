WITH calls AS (
    SELECT towerid, date_trunc('second', eventdate) AS starts, starts + to_seconds(duration) AS ends
    FROM history_records
    WHERE billingtype = 'call' AND towerid IS NOT NULL AND eventdate IS NOT NULL AND duration BETWEEN 1 AND 86400
), hourly AS (
    SELECT towerid, clock_hour,
           sum(date_diff('second', greatest(starts, clock_hour), least(ends, clock_hour + INTERVAL 1 HOUR))) AS carried
    FROM (SELECT *, unnest(range(date_trunc('hour', starts), ends, INTERVAL 1 HOUR)) AS clock_hour FROM calls)
    GROUP BY towerid, clock_hour
)
SELECT towerid, clock_hour::DATE AS traffic_day,
       first(clock_hour ORDER BY carried DESC, clock_hour) AS busy_hour,
       max(carried)::BIGINT AS busy_seconds,
       max(carried) / 3600 AS erlangs,
       sum(carried)::BIGINT AS day_seconds
FROM hourly
GROUP BY ALL
