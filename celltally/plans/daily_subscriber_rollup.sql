SELECT make_date("Year", "Month", "Day") AS billing_day,
       "SubscriberNumber" AS fromnumber,
       count(DISTINCT "Hour") AS active_hours,
       coalesce(sum("CallDuration"), 0)::BIGINT AS call_duration,
       coalesce(sum("SMSCount"), 0)::BIGINT AS sms_count,
       coalesce(sum("MB"), 0) AS mb,
       coalesce(sum("URICost"), 0) AS uri_cost
FROM archive_billing
GROUP BY ALL
