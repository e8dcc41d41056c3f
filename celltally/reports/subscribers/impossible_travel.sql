WITH hops AS (
    SELECT recordid, fromnumber, eventdate, towerid,
           lag(recordid) OVER trail AS previous_recordid,
           lag(towerid) OVER trail AS previous_towerid,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(latitude - lag(latitude) OVER trail) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER trail))
                 * sin(radians(longitude - lag(longitude) OVER trail) / 2) ** 2
           ))) AS distance_km,
           (epoch_us(eventdate) - epoch_us(lag(eventdate) OVER trail)) / 1000000 AS gap_seconds
    FROM history_records
    JOIN tower_positions USING (towerid)
    WHERE eventdate IS NOT NULL AND fromnumber != ''
    WINDOW trail AS (PARTITION BY fromnumber ORDER BY eventdate, recordid)
)
SELECT * FROM hops WHERE distance_km > 50 AND distance_km * 3600 > 900 * gap_seconds
