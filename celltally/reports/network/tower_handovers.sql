WITH steps AS (
    SELECT fromnumber, lag(towerid) OVER trail AS from_tower, towerid AS to_tower,
           eventdate <= lag(eventdate) OVER trail + INTERVAL 600 SECOND AS soon
    FROM history_records
    WHERE towerid IS NOT NULL AND eventdate IS NOT NULL AND fromnumber != ''
    WINDOW trail AS (PARTITION BY fromnumber ORDER BY eventdate, recordid)
)
SELECT from_tower, to_tower, count(*) AS moves, count(DISTINCT fromnumber) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_tower) AS share
FROM steps
WHERE soon AND from_tower != to_tower
GROUP BY from_tower, to_tower
