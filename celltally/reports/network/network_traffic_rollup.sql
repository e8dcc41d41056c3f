SELECT CASE grouping(event_day, city, towerid) WHEN 0 THEN 'tower' WHEN 1 THEN 'city' WHEN 3 THEN 'day' ELSE 'all' END
           AS grain,
       event_day, city, towerid,
       count(*) AS records,
       count(DISTINCT nullif(fromnumber, '')) AS users,
       coalesce(sum(duration) FILTER (billingtype = 'call' AND duration > 0), 0)::BIGINT AS call_seconds,
       coalesce(sum(bytes) FILTER (billingtype = 'data' AND bytes > 0), 0)::BIGINT AS data_bytes
FROM (SELECT *, eventdate::DATE AS event_day FROM history_records LEFT JOIN tower_cities USING (towerid))
WHERE eventdate IS NOT NULL
GROUP BY ROLLUP (event_day, city, towerid)
