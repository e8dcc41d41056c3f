SELECT window_from, towerid, subscriberid, callednumber,
       strftime(first_call, '%Y-%m-%dT%H:%M:%S.%gZ') AS windowstart,
       strftime(last_call, '%Y-%m-%dT%H:%M:%S.%gZ') AS windowend,
       callduration
FROM feed_windows
