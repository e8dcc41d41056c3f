WITH described AS (
    SELECT r.fromnumber, r.bytes,
           (SELECT min(city) FROM towers t WHERE t.towerid = r.towerid) AS city,
           (SELECT min(category) FROM websites w WHERE w.uri = r.uri) AS category,
           r.uri IN (SELECT uri FROM offers) AS offered,
           r.fromnumber IN (SELECT subscribernumber FROM subscribers) AS listed
    FROM archive_records r
    WHERE billingtype = 'data'
)
SELECT city, category, count(*) AS records, count(*) FILTER (offered) AS offer_records,
       count(DISTINCT fromnumber) FILTER (listed) AS listed_subscribers, sum(bytes) / 1024 AS mb
FROM described
GROUP BY city, category
