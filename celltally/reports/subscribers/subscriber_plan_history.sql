WITH states AS (
    SELECT subscribernumber, NULL::TIMESTAMP AS valid_from, true AS is_open, min(dataplan) AS dataplan
    FROM subscribers WHERE subscribernumber IS NOT NULL GROUP BY subscribernumber
    UNION ALL
    SELECT subscribernumber, changedat, changetype != 'delete', if(changetype = 'delete', NULL, dataplan)
    FROM account_changes
), turns AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY subscribernumber ORDER BY valid_from NULLS FIRST)
    QUALIFY is_open IS DISTINCT FROM lag(is_open) OVER in_time OR dataplan IS DISTINCT FROM lag(dataplan) OVER in_time
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY subscribernumber ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM turns
)
SELECT subscribernumber,
       (row_number() OVER (PARTITION BY subscribernumber ORDER BY valid_from NULLS FIRST))::INTEGER AS period_no,
       dataplan, valid_from, valid_to
FROM periods
WHERE is_open
