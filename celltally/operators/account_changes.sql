SELECT * REPLACE (make_timestamp(epoch_us(changedat)) AS changedat),
       row_number() OVER (PARTITION BY subscribernumber ORDER BY changedat DESC) = 1 AS is_latest
FROM (
    SELECT *
    FROM subscriber_changes
    WHERE subscribernumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscribernumber, changedat ORDER BY changeid DESC) = 1
)
