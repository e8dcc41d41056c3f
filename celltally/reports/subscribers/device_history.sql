WITH steps AS (
    SELECT fromnumber, eventdate, recordid, imei,
           lag(imei) OVER (PARTITION BY fromnumber ORDER BY eventdate, recordid) AS imei_before
    FROM history_records
    WHERE eventdate IS NOT NULL AND fromnumber != '' AND trim(imei, '0') != ''
), numbered AS (
    SELECT *, count(*) FILTER (imei IS DISTINCT FROM imei_before)
                  OVER (PARTITION BY fromnumber ORDER BY eventdate, recordid) AS run
    FROM steps
)
SELECT fromnumber, run::INTEGER AS run_no, imei, max(nullif(imei_before, imei)) AS previous_imei,
       min(eventdate) AS first_seen, max(eventdate) AS last_seen, count(*) AS records
FROM numbered
GROUP BY fromnumber, run, imei
