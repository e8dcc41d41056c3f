WITH measured AS (
    SELECT fromnumber, billingtype,
           coalesce(CASE billingtype WHEN 'call' THEN duration WHEN 'data' THEN bytes
                                     ELSE (eventdate IS NOT NULL)::INTEGER END, 0)::BIGINT AS units,
           row_number() OVER (
               PARTITION BY towerid, eventdate, imei, fromnumber, tonumber, billingtype,
                            duration, bytes, protocol, port, uri, cost
           ) AS copy_no,
           greatest(1, (SELECT count(*) FROM subscribers WHERE subscribernumber = r.fromnumber)) AS listings,
           greatest(1, (SELECT count(*) FROM offers o WHERE o.uri = r.uri AND r.billingtype = 'data')) AS offer_rows
    FROM archive_records r
    WHERE billingtype IN ('call', 'sms', 'data')
)
SELECT fromnumber, billingtype,
       (sum(units) FILTER (copy_no = 1))::BIGINT AS true_units,
       sum(units)::BIGINT AS received_units,
       sum(units * listings * offer_rows)::BIGINT AS billed_units
FROM measured
GROUP BY fromnumber, billingtype
HAVING true_units != received_units OR received_units != billed_units
