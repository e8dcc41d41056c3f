WITH routed AS (
    SELECT *,
           CASE
               WHEN tonumber IN (SELECT subscribernumber FROM subscribers) THEN 'own'
               WHEN starts_with(tonumber, '+') THEN left(tonumber, 6)
               ELSE 'other'
           END AS network
    FROM history_records
    WHERE eventdate IS NOT NULL AND billingtype IN ('call', 'sms')
)
SELECT eventdate::DATE AS event_day, network,
       count(*) FILTER (billingtype = 'call') AS calls,
       count(*) FILTER (billingtype = 'call' AND duration > 0) AS answered,
       coalesce(sum(ceil(duration / 60)) FILTER (billingtype = 'call' AND duration > 0), 0)::BIGINT AS started_minutes,
       count(*) FILTER (billingtype = 'sms') AS texts,
       count(DISTINCT nullif(tonumber, '')) AS destinations
FROM routed
GROUP BY ALL
