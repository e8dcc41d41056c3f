SELECT uri, offer, sum(costpermb) AS costpermb, sum(bytes) / 1024 * min(costpermb) AS uricost
FROM history_rows
LEFT JOIN offers USING (uri)
WHERE billingtype = 'data'
GROUP BY uri, offer
