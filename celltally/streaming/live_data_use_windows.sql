WITH counted AS (SELECT * FROM timely_records WHERE billingtype = 'data')
SELECT window_from, city, dataplan, category, offer, count(*) AS records, sum(bytes) / 1024 AS mb
FROM counted r
LEFT JOIN towers t ON r.towerid = t.towerid
LEFT JOIN subscribers s ON r.fromnumber = s.subscribernumber
LEFT JOIN websites w ON r.uri = w.uri
LEFT JOIN offers o ON r.uri = o.uri
WHERE window_from + INTERVAL 1200 SECOND <= (SELECT max(eventdate) FROM counted)
GROUP BY ALL
