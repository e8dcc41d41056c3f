WITH archived AS (
    SELECT DISTINCT ON (filepath, sequencenumber) *, false AS live FROM archive_records
), newer AS (
    SELECT DISTINCT ON (partitionid, sequencenumber) *, true AS live
    FROM feed_records f
    WHERE coalesce(
        sequencenumber > (SELECT max(sequencenumber) FROM archived a WHERE a.partitionid = f.partitionid), true
    )
)
SELECT fromnumber, billingtype,
       count(*) FILTER (NOT live) AS archived_records,
       count(*) FILTER (live) AS live_records,
       coalesce(sum(duration), 0)::BIGINT AS total_duration,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       max(eventdate) AS last_event
FROM (FROM archived UNION ALL BY NAME FROM newer)
WHERE billingtype IN ('call', 'sms', 'data')
GROUP BY fromnumber, billingtype
