WITH compared AS (
    SELECT partitionid, sequencenumber,
           coalesce(date_trunc('hour', min(f.enqueuedtime)), min(a.folder_hour)) AS hour_start,
           CASE
               WHEN count(a.folder_hour) = 0 THEN 'feed_only'
               WHEN count(f.enqueuedtime) = 0 THEN 'capture_only'
               WHEN bool_or(f.body IS NOT DISTINCT FROM a.body) THEN 'same'
               ELSE 'differs'
           END AS status
    FROM (SELECT DISTINCT * FROM feed_messages) f
    FULL JOIN archive_messages a USING (partitionid, sequencenumber)
    GROUP BY partitionid, sequencenumber
)
SELECT hour_start, partitionid, status, count(*) AS messages,
       min(sequencenumber) AS first_sequence, max(sequencenumber) AS last_sequence
FROM compared
GROUP BY ALL
