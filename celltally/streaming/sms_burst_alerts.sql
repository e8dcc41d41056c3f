WITH counted AS (
    SELECT * FROM timely_records WHERE billingtype = 'sms' AND fromnumber != '' AND tonumber != ''
)
SELECT fromnumber, window_from, count(DISTINCT tonumber) AS recipients, count(*) AS texts
FROM counted
WHERE window_from + INTERVAL 1200 SECOND <= (SELECT max(eventdate) FROM counted)
GROUP BY fromnumber, window_from
HAVING recipients >= 5
