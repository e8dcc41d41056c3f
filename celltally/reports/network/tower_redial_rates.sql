WITH calls AS (
    SELECT towerid, duration, eventdate + to_seconds(duration) AS ends,
           lead(eventdate) OVER (PARTITION BY fromnumber, tonumber ORDER BY eventdate, recordid) AS next_call
    FROM history_records
    WHERE billingtype = 'call' AND eventdate IS NOT NULL
      AND fromnumber != '' AND tonumber != '' AND fromnumber != tonumber
)
SELECT towerid, count(*) AS answered,
       count(*) FILTER (next_call BETWEEN ends AND ends + INTERVAL 60 SECOND) AS redialled,
       redialled / answered AS rate
FROM calls
WHERE duration > 0
GROUP BY towerid
