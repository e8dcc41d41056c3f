WITH calls AS (
    SELECT * FROM timely_records
    WHERE billingtype = 'call' AND fromnumber != '' AND tonumber != '' AND fromnumber != tonumber
)
SELECT DISTINCT m.fromnumber AS caller, m.tonumber AS callee, m.eventdate AS missed_at, r.eventdate AS returned_at
FROM calls m
JOIN calls r ON r.fromnumber = m.tonumber AND r.tonumber = m.fromnumber
WHERE m.duration = 0 AND r.duration > 0
  AND r.eventdate > m.eventdate AND r.eventdate <= m.eventdate + INTERVAL 600 SECOND
