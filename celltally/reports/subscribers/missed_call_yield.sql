WITH calls AS (
    SELECT * FROM history_records
    WHERE billingtype = 'call' AND eventdate IS NOT NULL
      AND fromnumber != '' AND tonumber != '' AND fromnumber != tonumber
), rings AS (
    SELECT fromnumber AS caller, count(*) AS missed_calls, count(DISTINCT tonumber) AS targets
    FROM calls
    WHERE duration = 0
    GROUP BY fromnumber
), returned AS (
    SELECT tonumber AS caller, count(*) AS calls_back, sum(cost) FILTER (isfinite(cost)) AS charges
    FROM calls r
    WHERE duration > 0 AND EXISTS (
        FROM calls m
        WHERE m.duration = 0 AND m.fromnumber = r.tonumber AND m.tonumber = r.fromnumber
          AND m.eventdate < r.eventdate AND r.eventdate <= m.eventdate + INTERVAL 1 HOUR
    )
    GROUP BY tonumber
)
SELECT caller, missed_calls, targets, coalesce(calls_back, 0) AS callbacks, coalesce(charges, 0) AS callback_charges
FROM rings
LEFT JOIN returned USING (caller)
