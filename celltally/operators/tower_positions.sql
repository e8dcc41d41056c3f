SELECT towerid, latitude, longitude
FROM towers
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY towerid ORDER BY latitude, longitude) = 1
