SELECT partitionid, sequencenumber, enqueuedtime,
       strftime(enqueuedtime, '%Y%m%d%H') AS hour_key,
       strftime(enqueuedtime, '%Y/%m/%d/%H') AS hour_path,
       year(enqueuedtime)::INTEGER AS "Year", month(enqueuedtime)::INTEGER AS "Month",
       day(enqueuedtime)::INTEGER AS "Day", hour(enqueuedtime)::INTEGER AS "Hour"
FROM feed_messages
