WITH lags AS (
    SELECT DISTINCT partitionid, sequencenumber, towerid, epoch_ms(enqueuedtime) - epoch_ms(eventdate) AS lag_ms
    FROM (SELECT * REPLACE (date_trunc('millisecond', eventdate) AS eventdate,
                            date_trunc('millisecond', enqueuedtime) AS enqueuedtime) FROM feed_records)
    WHERE eventdate IS NOT NULL
)
SELECT towerid, count(*) AS messages, count(*) FILTER (lag_ms < 0) AS early, count(*) FILTER (lag_ms > 600000) AS late,
       list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(99 * count(*) + 99) // 100] AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY towerid
