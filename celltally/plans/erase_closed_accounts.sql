WITH closed AS (
    SELECT subscribernumber FROM account_changes WHERE is_latest AND changetype = 'delete'
), marked AS (
    SELECT eventdate::DATE AS event_day, tonumber,
           coalesce(fromnumber IN (FROM closed), false) AS deleted,
           coalesce(tonumber IN (FROM closed), false) AS blanked
    FROM history_rows
)
SELECT event_day,
       count(*) AS rows_before,
       count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (NOT deleted) AS rows_after,
       count(*) FILTER (NOT deleted AND blanked) AS numbers_blanked,
       count(tonumber) FILTER (NOT deleted AND NOT blanked) AS numbers_left
FROM marked
GROUP BY event_day
