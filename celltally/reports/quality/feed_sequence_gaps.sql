SELECT partitionid,
       lag(sequencenumber) OVER numbering + 1 AS first_missing,
       sequencenumber - 1 AS last_missing,
       sequencenumber - lag(sequencenumber) OVER numbering - 1 AS missing,
       lag(enqueuedtime) OVER numbering AS enqueued_before,
       enqueuedtime AS enqueued_after
FROM (SELECT DISTINCT partitionid, sequencenumber, enqueuedtime FROM feed_messages)
WINDOW numbering AS (PARTITION BY partitionid ORDER BY sequencenumber)
QUALIFY missing > 0
