SELECT cells_per_degree,
       floor(longitude * cells_per_degree)::INTEGER AS cell_x,
       floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       date_trunc('hour', eventdate) AS hour_start,
       count(*) AS records,
       count(DISTINCT towerid) AS active_towers,
       coalesce(sum(bytes) FILTER (bytes > 0), 0)::BIGINT AS total_bytes
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM history_records JOIN tower_positions USING (towerid))
WHERE eventdate IS NOT NULL
GROUP BY ALL
