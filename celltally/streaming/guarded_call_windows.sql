SELECT time_bucket(INTERVAL 600 SECOND, eventdate) AS window_from,
       towerid, fromnumber AS subscriberid, tonumber AS callednumber,
       min(eventdate) AS first_call, max(eventdate) AS last_call, sum(duration)::BIGINT AS callduration
FROM feed_records
LEFT JOIN subscribers ON fromnumber = subscribernumber
WHERE billingtype = 'call' AND eventdate < enqueuedtime + INTERVAL 600 SECOND
GROUP BY window_from, towerid, fromnumber, tonumber
QUALIFY window_from + INTERVAL 1200 SECOND <= max(max(eventdate)) OVER ()
