WITH rates AS (
    SELECT offer, uri, min(costpermb) FILTER (isfinite(costpermb)) AS rate
    FROM offers
    WHERE offer IS NOT NULL
    GROUP BY offer, uri
)
SELECT offer, count(DISTINCT uri) AS sites, count(recordid) AS records, count(DISTINCT nullif(fromnumber, '')) AS users,
       coalesce(sum(bytes) / 1024, 0) AS mb, coalesce(sum(bytes / 1024 * rate), 0) AS revenue
FROM rates
LEFT JOIN (SELECT * FROM history_records WHERE billingtype = 'data' AND bytes > 0) USING (uri)
GROUP BY offer
