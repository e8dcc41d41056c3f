SELECT * EXCLUDE ("Year", "Month", "Day", "Hour") FROM history_billing WHERE "BillingType" = 'call'
