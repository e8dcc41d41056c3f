SELECT DISTINCT filepath, sequencenumber,
       try_strptime(enqueuedtimeutc, '%-m/%-d/%Y %-I:%M:%S %p') AS enqueuedtime,
       eventdate::DATE AS event_day,
       towerid, eventdate, imei, fromnumber, tonumber, billingtype, duration, bytes, protocol, port, uri, cost
FROM archive_records
