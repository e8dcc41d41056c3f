WITH calls AS (
    SELECT recordid, towerid, eventdate AS starts, eventdate + to_seconds(duration) AS ends
    FROM history_records
    WHERE billingtype = 'call' AND towerid IS NOT NULL AND eventdate IS NOT NULL AND duration > 0
), running AS (
    SELECT towerid, instant, step, sum(step) OVER (PARTITION BY towerid ORDER BY instant) AS at_once
    FROM (SELECT towerid, unnest([starts, ends]) AS instant, unnest([1, -1]) AS step FROM calls)
)
SELECT towerid, count(*) FILTER (step = 1) AS calls, max(at_once)::BIGINT AS peak_calls,
       first(instant ORDER BY at_once DESC, instant) AS peak_at
FROM running
GROUP BY towerid
