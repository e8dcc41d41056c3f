WITH sites AS (
    SELECT eventdate::DATE AS event_day, city, uri,
           sum(bytes)::BIGINT AS total_bytes, count(DISTINCT nullif(fromnumber, '')) AS users
    FROM history_records
    LEFT JOIN tower_cities USING (towerid)
    WHERE billingtype = 'data' AND eventdate IS NOT NULL AND uri IS NOT NULL AND bytes > 0
    GROUP BY ALL
)
SELECT event_day, city,
       (row_number() OVER (PARTITION BY event_day, city ORDER BY total_bytes DESC, uri))::INTEGER AS site_rank,
       uri,
       (SELECT min(sitename) FROM websites w WHERE w.uri = sites.uri) AS sitename,
       total_bytes, users,
       total_bytes / sum(total_bytes) OVER (PARTITION BY event_day, city) AS share
FROM sites
QUALIFY site_rank <= 10
