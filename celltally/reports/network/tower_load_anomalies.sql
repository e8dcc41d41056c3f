WITH seen AS (
    SELECT towerid, date_trunc('hour', eventdate) AS hour_start, count(*) AS records
    FROM history_records
    WHERE towerid IS NOT NULL AND eventdate >= '2018-12-31' AND eventdate < '2019-01-28'
    GROUP BY ALL
), every_hour AS (
    SELECT towerid, unnest(range(TIMESTAMP '2018-12-31', TIMESTAMP '2019-01-28', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT towerid FROM seen)
), compared AS (
    SELECT towerid, hour_start, coalesce(records, 0) AS records,
           median(coalesce(records, 0)::DOUBLE) OVER (PARTITION BY towerid, hour(hour_start)) AS usual
    FROM every_hour
    LEFT JOIN seen USING (towerid, hour_start)
)
SELECT towerid, hour_start,
       CASE WHEN records > 3 * usual + 5 THEN 'surge' WHEN usual > 3 * records + 5 THEN 'drop' END AS kind,
       records, usual
FROM compared
WHERE kind IS NOT NULL
