WITH windowed AS (
    SELECT towerid, bytes, date_trunc('minute', eventdate) - to_minutes(unnest(range(10))) AS window_from
    FROM timely_records
)
SELECT towerid, window_from, count(*) AS event_count, coalesce(sum(bytes) FILTER (bytes > 0), 0)::BIGINT AS total_bytes
FROM windowed
WHERE window_from + INTERVAL 1200 SECOND <= (SELECT max(eventdate) FROM timely_records)
GROUP BY towerid, window_from
