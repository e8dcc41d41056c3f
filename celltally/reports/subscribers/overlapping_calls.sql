WITH calls AS (
    SELECT fromnumber, recordid, duration, epoch(date_trunc('second', eventdate))::BIGINT AS starts
    FROM history_records
    WHERE billingtype = 'call' AND eventdate IS NOT NULL AND fromnumber != '' AND duration > 0
), flagged AS (
    SELECT *, coalesce(starts < max(starts + duration) OVER (
               PARTITION BY fromnumber ORDER BY starts, recordid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), false) AS is_overlap
    FROM calls
), stretches AS (
    SELECT fromnumber, count(*) AS calls, sum(duration) AS billed, max(starts + duration) - min(starts) AS busy
    FROM (
        SELECT *, count(*) FILTER (NOT is_overlap) OVER (PARTITION BY fromnumber ORDER BY starts, recordid) AS stretch
        FROM flagged
    )
    GROUP BY fromnumber, stretch
)
SELECT fromnumber, sum(calls)::BIGINT AS calls, sum(calls - 1)::BIGINT AS overlapping,
       sum(billed)::BIGINT AS billed_seconds, sum(busy)::BIGINT AS busy_seconds
FROM stretches
GROUP BY fromnumber
HAVING overlapping > 0
