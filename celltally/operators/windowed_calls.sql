SELECT time_bucket(INTERVAL 600 SECOND, eventdate) AS window_from,
       towerid,
       fromnumber AS subscriberid,
       tonumber AS callednumber,
       min(eventdate) AS first_call,
       max(eventdate) AS last_call,
       sum(duration)::BIGINT AS callduration
FROM {source}
LEFT JOIN subscribers ON fromnumber = subscribernumber
WHERE billingtype = 'call' AND eventdate IS NOT NULL
GROUP BY ALL
