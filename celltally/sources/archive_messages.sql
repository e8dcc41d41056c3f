SELECT *, try_strptime(left(filepath, 13), '%Y/%m/%d/%H') AS folder_hour, split_part(filepath, '/', 7) AS partitionid
FROM cdr_capture
WHERE regexp_full_match(filepath, '\d{4}/\d\d/\d\d/\d\d/mobile/cdr/[^/]+/[^/]+/[^/]*\.avro')
  AND folder_hour IS NOT NULL
