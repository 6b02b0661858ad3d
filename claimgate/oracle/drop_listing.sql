SELECT file_name, feed, regexp_extract(file_name, 'claims_([A-Za-z_]+)_([0-9]{8})\.csv$', 1) AS kind,
       CAST(try_strptime(regexp_extract(file_name, 'claims_([A-Za-z_]+)_([0-9]{8})\.csv$', 2), '%Y%m%d') AS DATE) AS file_date
FROM landed_files
WHERE regexp_matches(file_name, 'claims_([A-Za-z_]+)_([0-9]{8})\.csv$')
  AND try_strptime(regexp_extract(file_name, 'claims_([A-Za-z_]+)_([0-9]{8})\.csv$', 2), '%Y%m%d') IS NOT NULL
ORDER BY file_name
