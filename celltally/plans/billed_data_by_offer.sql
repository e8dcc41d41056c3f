SELECT make_timestamp("Year", "Month", "Day", "Hour", 0, 0) AS hour_start, "DataOffer" AS offer,
       count(DISTINCT "SubscriberNumber") AS users, sum("MB") AS mb, sum("URICost") AS billed
FROM archive_billing
WHERE "BillingType" = 'data'
GROUP BY ALL
