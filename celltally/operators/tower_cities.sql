SELECT towerid, min(city) AS city FROM towers GROUP BY towerid
