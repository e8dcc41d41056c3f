SELECT *, time_bucket(INTERVAL 600 SECOND, eventdate) AS window_from
FROM feed_records
WHERE eventdate <= enqueuedtime AND eventdate > enqueuedtime - INTERVAL 600 SECOND
