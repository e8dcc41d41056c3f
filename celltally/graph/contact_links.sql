SELECT DISTINCT fromnumber AS src, tonumber AS dst
FROM history_rows
WHERE billingtype IN ('call', 'sms') AND fromnumber != '' AND tonumber != '' AND fromnumber != tonumber
