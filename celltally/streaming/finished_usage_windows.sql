WITH counted AS (
    SELECT * REPLACE (if(billingtype = 'data', NULL, tonumber) AS tonumber, if(billingtype = 'data', uri, NULL) AS uri)
    FROM timely_records
    WHERE billingtype IN ('call', 'sms', 'data')
)
SELECT window_from, billingtype, fromnumber AS subscriberid, tonumber AS callednumber,
       CASE WHEN billingtype = 'call' THEN sum(duration)::BIGINT END AS callduration,
       CASE WHEN billingtype = 'sms' THEN count(*) END AS smscount,
       uri,
       CASE WHEN billingtype = 'data' THEN sum(bytes) / 1024 END AS mb,
       sum(costpermb) AS costpermb,
       sum(bytes) / 1024 * min(costpermb) AS uricost,
       offer AS dataoffer
FROM counted
LEFT JOIN offers USING (uri)
WHERE window_from + INTERVAL 1200 SECOND <= (SELECT max(eventdate) FROM counted)
GROUP BY window_from, billingtype, fromnumber, tonumber, uri, offer
