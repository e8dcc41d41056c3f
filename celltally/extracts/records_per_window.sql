SELECT time_bucket(INTERVAL 600 SECOND, eventdate) AS window_from,
       time_bucket(INTERVAL 600 SECOND, eventdate) + INTERVAL 600 SECOND AS window_to,
       billingtype,
       count(*) AS records
FROM history_rows
WHERE eventdate IS NOT NULL
GROUP BY ALL
