SELECT DISTINCT towerid, eventdate, imei, fromnumber, tonumber, billingtype, duration, bytes, protocol, port, uri, cost
FROM timely_records
