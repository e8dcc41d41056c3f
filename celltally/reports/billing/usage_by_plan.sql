WITH planned AS (
    SELECT h.*,
           CASE
               WHEN c.changeid IS NULL
                   THEN (SELECT min(dataplan) FROM subscribers WHERE subscribernumber = h.fromnumber)
               WHEN c.changetype != 'delete' THEN c.dataplan
           END AS dataplan
    FROM history_records h
    ASOF LEFT JOIN account_changes c ON h.fromnumber = c.subscribernumber AND h.eventdate >= c.changedat
    WHERE eventdate IS NOT NULL AND billingtype IN ('call', 'sms', 'data')
)
SELECT eventdate::DATE AS event_day, dataplan, billingtype,
       count(*) AS records,
       count(DISTINCT nullif(fromnumber, '')) AS users,
       coalesce(sum(duration) FILTER (duration > 0), 0)::BIGINT AS total_duration,
       coalesce(sum(bytes) FILTER (bytes > 0), 0)::BIGINT AS total_bytes
FROM planned
GROUP BY ALL
