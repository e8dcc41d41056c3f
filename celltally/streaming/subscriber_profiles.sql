SELECT fromnumber,
       count(*) FILTER (billingtype = 'call') AS calls,
       count(*) FILTER (billingtype = 'sms') AS texts,
       count(*) FILTER (billingtype = 'data') AS data_records,
       coalesce(sum(duration) FILTER (billingtype = 'call' AND duration > 0), 0)::BIGINT AS call_seconds,
       coalesce(sum(bytes) FILTER (billingtype = 'data' AND bytes > 0), 0)::BIGINT AS data_bytes,
       min(eventdate) AS first_seen,
       max(eventdate) AS last_seen,
       first(towerid ORDER BY eventdate DESC, towerid DESC) FILTER (towerid IS NOT NULL) AS last_tower
FROM feed_records
WHERE fromnumber != '' AND eventdate IS NOT NULL
GROUP BY fromnumber
