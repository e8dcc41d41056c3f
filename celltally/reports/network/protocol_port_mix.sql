WITH transfers AS (
    SELECT towerid, port, bytes,
           CASE
               WHEN protocol = 6 AND port = 443 THEN 'https'
               WHEN protocol = 17 AND port = 443 THEN 'quic'
               WHEN protocol = 6 AND port = 80 THEN 'http'
               WHEN protocol IN (6, 17) AND port = 53 THEN 'dns'
               ELSE 'other'
           END AS service
    FROM history_records
    WHERE billingtype = 'data' AND bytes > 0
)
SELECT towerid,
       sum(if(service = 'https', bytes, 0))::BIGINT AS https_bytes,
       sum(if(service = 'quic', bytes, 0))::BIGINT AS quic_bytes,
       sum(if(service = 'http', bytes, 0))::BIGINT AS http_bytes,
       sum(if(service = 'dns', bytes, 0))::BIGINT AS dns_bytes,
       sum(if(service = 'other', bytes, 0))::BIGINT AS other_bytes,
       sum(bytes)::BIGINT AS total_bytes,
       first(port ORDER BY bytes DESC, port) FILTER (service = 'other' AND port IS NOT NULL) AS top_other_port
FROM (SELECT towerid, service, port, sum(bytes) AS bytes FROM transfers GROUP BY ALL)
GROUP BY towerid
