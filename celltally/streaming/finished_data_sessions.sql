WITH counted AS (
    SELECT *,
           eventdate > lag(eventdate) OVER (PARTITION BY fromnumber ORDER BY eventdate) + INTERVAL 600 SECOND AS starts
    FROM timely_records
    WHERE billingtype = 'data' AND fromnumber != ''
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY fromnumber ORDER BY eventdate) AS session FROM counted
)
SELECT fromnumber, min(eventdate) AS first_event, max(eventdate) AS last_event, count(*) AS records,
       count(DISTINCT uri) AS sites, coalesce(sum(bytes) FILTER (bytes > 0), 0)::BIGINT AS total_bytes
FROM numbered
GROUP BY fromnumber, session
HAVING last_event + INTERVAL 1200 SECOND <= (SELECT max(eventdate) FROM counted)
