SELECT h.uri, h.towerid, h.* EXCLUDE (uri, towerid),
       name AS "Name", address AS "Address", city AS "City", longitude AS "Longitude", latitude AS "Latitude",
       s.*, sitename, category, offer, costpermb
FROM history_rows h
LEFT JOIN towers t ON h.towerid = t.towerid
LEFT JOIN subscribers s ON h.fromnumber = s.subscribernumber
LEFT JOIN websites w ON h.uri = w.uri
LEFT JOIN offers o ON h.uri = o.uri
