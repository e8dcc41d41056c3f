WITH counted AS (
    SELECT r.folder_hour, r.eventdate, r.billingtype AS kind, r.fromnumber, r.duration, r.bytes, o.offer, o.costpermb,
           CASE WHEN r.billingtype != 'data' THEN r.tonumber END AS callee,
           CASE WHEN r.billingtype = 'data' THEN r.uri END AS site
    FROM {source} r
    LEFT JOIN subscribers s ON r.fromnumber = s.subscribernumber
    LEFT JOIN offers o ON o.uri = CASE WHEN r.billingtype = 'data' THEN r.uri END
    WHERE r.billingtype IN ('call', 'sms', 'data')
)
SELECT year(folder_hour)::INTEGER AS "Year",
       month(folder_hour)::INTEGER AS "Month",
       day(folder_hour)::INTEGER AS "Day",
       hour(folder_hour)::INTEGER AS "Hour",
       min(eventdate) AS "EventDate",
       kind AS "BillingType",
       fromnumber AS "SubscriberNumber",
       callee AS "CalledNumber",
       CASE WHEN kind = 'call' THEN sum(duration)::BIGINT END AS "CallDuration",
       CASE WHEN kind = 'sms' THEN count(eventdate) END AS "SMSCount",
       site AS "URI",
       CASE WHEN kind = 'data' THEN sum(bytes) / 1024 END AS "MB",
       sum(costpermb) AS "CostPerMB",
       sum(bytes) / 1024 * min(costpermb) AS "URICost",
       CASE WHEN kind = 'data' THEN '' END AS "Dataplan",
       offer AS "DataOffer"
FROM counted
GROUP BY folder_hour, kind, fromnumber, callee, site, offer
