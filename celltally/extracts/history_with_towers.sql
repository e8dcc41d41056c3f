SELECT h.towerid, h.* EXCLUDE (towerid),
       name AS "Name", address AS "Address", city AS "City", longitude AS "Longitude", latitude AS "Latitude"
FROM history_rows h
LEFT JOIN towers t ON h.towerid = t.towerid
