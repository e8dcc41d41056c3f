SELECT towerid AS "towerId",
       strftime(eventdate, '%Y-%m-%dT%H:%M:%S.%gZ') AS "eventDate",
       name AS towername,
       address AS toweraddress,
       city AS towercity,
       longitude::VARCHAR AS towerlongitude,
       latitude::VARCHAR AS towerlatitude,
       '' AS imei,
       fromnumber AS "fromNumber",
       tonumber AS "toNumber",
       billingtype AS "billingType",
       duration, bytes, protocol, port, uri, cost
FROM feed_records
LEFT JOIN towers USING (towerid)
