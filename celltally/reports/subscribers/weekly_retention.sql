WITH activity AS (
    SELECT DISTINCT fromnumber, date_trunc('week', eventdate)::DATE AS active_week
    FROM history_rows
    WHERE fromnumber != '' AND billingtype IN ('call', 'sms', 'data')
      AND eventdate >= '2018-12-31' AND eventdate < '2019-01-28'
), followed AS (
    SELECT *, unnest([0, 1, 2, 3]) AS weeks_later
    FROM (SELECT fromnumber, min(active_week) AS cohort_week FROM activity GROUP BY fromnumber)
)
SELECT cohort_week, weeks_later, count(*) AS cohort_size, count(active_week) AS active,
       active / cohort_size AS retention
FROM followed f
LEFT JOIN activity a ON a.fromnumber = f.fromnumber AND active_week = cohort_week + 7 * weeks_later
WHERE cohort_week + 7 * weeks_later < '2019-01-28'
GROUP BY cohort_week, weeks_later
