WITH best AS (
    SELECT * FROM offers
    WHERE isfinite(costpermb)
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY costpermb, offer NULLS LAST) = 1
)
SELECT recordid, towerid, fromnumber, uri, offer, cost,
       bytes / 1024 * costpermb AS expected_cost, cost > expected_cost AS overcharged
FROM history_records
JOIN best USING (uri)
WHERE billingtype = 'data' AND bytes >= 0 AND isfinite(cost) AND abs(cost - expected_cost) > 0.01::DOUBLE
