WITH sightings AS (
    SELECT fromnumber, towerid, eventdate + INTERVAL 13 HOUR AS local_time,
           CASE
               WHEN hour(local_time) >= 20 OR hour(local_time) < 7 THEN 'home'
               WHEN hour(local_time) >= 9 AND hour(local_time) < 17 AND isodow(local_time) <= 5 THEN 'work'
           END AS place
    FROM history_records
    WHERE towerid IS NOT NULL AND fromnumber != ''
), usual AS (
    SELECT fromnumber, place, towerid, city
    FROM sightings
    LEFT JOIN tower_cities USING (towerid)
    GROUP BY fromnumber, place, towerid, city
    QUALIFY row_number() OVER (PARTITION BY fromnumber, place ORDER BY count(*) DESC, towerid) = 1
)
SELECT h.city AS home_city, w.city AS work_city, count(*) AS users,
       count(*) FILTER (h.towerid = w.towerid) AS same_tower
FROM usual h
JOIN usual w USING (fromnumber)
WHERE h.place = 'home' AND w.place = 'work'
GROUP BY ALL
