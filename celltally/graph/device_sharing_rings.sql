WITH RECURSIVE uses AS (
    SELECT DISTINCT fromnumber, imei FROM history_rows WHERE fromnumber != '' AND trim(imei, '0') != ''
), reaches AS (
    SELECT fromnumber AS origin, imei FROM uses
    UNION
    SELECT r.origin, other.imei
    FROM (SELECT min(origin) AS origin, imei FROM reaches GROUP BY imei) r
    JOIN uses sharer USING (imei)
    JOIN uses other ON other.fromnumber = sharer.fromnumber
), members AS (
    SELECT fromnumber, imei, ring
    FROM uses
    JOIN (SELECT imei, min(origin) AS ring FROM reaches GROUP BY imei) USING (imei)
), sizes AS (
    SELECT ring, count(DISTINCT fromnumber) AS ring_numbers, count(DISTINCT imei) AS ring_devices
    FROM members
    GROUP BY ring
)
SELECT DISTINCT fromnumber, ring, ring_numbers, ring_devices FROM members JOIN sizes USING (ring) WHERE ring_numbers > 1
