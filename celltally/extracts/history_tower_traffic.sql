SELECT sum(bytes)::BIGINT AS total_bytes, count(*) AS event_count, name AS "Name"
FROM history_rows
LEFT JOIN towers USING (towerid)
GROUP BY name
