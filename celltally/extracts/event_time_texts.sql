SELECT partitionid, sequencenumber, strftime(eventdate, '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time FROM feed_records
