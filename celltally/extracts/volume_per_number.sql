SELECT fromnumber, sum(bytes) / 1024 AS mb FROM history_rows WHERE billingtype = 'data' GROUP BY fromnumber
