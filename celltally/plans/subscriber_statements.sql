SELECT fromnumber,
       date_trunc('month', eventdate)::DATE AS month_start,
       (SELECT min(subscribername) FROM subscribers WHERE subscribernumber = fromnumber) AS subscribername,
       count(*) FILTER (billingtype = 'call') AS calls,
       count(*) FILTER (billingtype = 'sms') AS texts,
       count(*) FILTER (billingtype = 'data') AS data_records,
       coalesce(sum(duration) FILTER (billingtype = 'call' AND duration > 0), 0)::BIGINT AS call_seconds,
       coalesce(sum(bytes) FILTER (billingtype = 'data' AND bytes > 0), 0)::BIGINT AS data_bytes,
       coalesce(sum(cost) FILTER (isfinite(cost)), 0) AS charge,
       count(*) - count(*) FILTER (isfinite(cost)) AS unpriced
FROM history_records
WHERE eventdate IS NOT NULL AND fromnumber != '' AND billingtype IN ('call', 'sms', 'data')
GROUP BY fromnumber, month_start
