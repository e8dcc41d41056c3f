SELECT time_bucket(INTERVAL 600 SECOND, eventdate) AS window_from, count(*) AS calls
FROM feed_records
WHERE billingtype = 'call'
GROUP BY window_from
QUALIFY window_from + INTERVAL 1200 SECOND <= max(max(eventdate)) OVER ()
