WITH documents AS (
    SELECT *, try_cast(try(decode(body)) AS JSON) AS doc FROM {source}
), fields AS (
    SELECT *,
           list_transform(
               json_extract(doc, ['$.towerId', '$.imei', '$.fromNumber', '$.toNumber', '$.billingType', '$.uri']),
               lambda v: CASE WHEN json_type(v) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN v ->> '$' END
           ) AS texts,
           list_transform(
               json_extract(doc, ['$.duration', '$.bytes', '$.protocol', '$.port']),
               lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v ->> '$' AS INTEGER) END
           ) AS numbers,
           doc ->> '$.eventDate' AS time_text
    FROM documents
)
SELECT * EXCLUDE (doc, texts, numbers, time_text),
       texts[1] AS towerid,
       CASE
           WHEN json_type(doc, '$.eventDate') IN ('BIGINT', 'UBIGINT')
               THEN try(make_timestamp(time_text::BIGINT * 1000000))
           WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
               THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
           WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
               THEN try_cast(time_text AS TIMESTAMP)
       END AS eventdate,
       texts[2] AS imei,
       texts[3] AS fromnumber,
       texts[4] AS tonumber,
       texts[5] AS billingtype,
       numbers[1] AS duration,
       numbers[2] AS bytes,
       numbers[3] AS protocol,
       numbers[4] AS port,
       texts[6] AS uri,
       CASE
           WHEN json_type(doc, '$.cost') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(doc ->> '$.cost' AS DOUBLE)
       END AS cost
FROM fields
