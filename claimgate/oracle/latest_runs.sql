WITH lr AS (
  SELECT NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), '') AS feed, batch_date, run_id, status, start_ts FROM run_audit
  QUALIFY row_number() OVER (PARTITION BY NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), ''), batch_date ORDER BY start_ts DESC, run_id DESC) = 1
), topd AS (SELECT DISTINCT batch_date FROM run_audit ORDER BY batch_date DESC NULLS LAST LIMIT 7),
latest AS (SELECT * FROM lr WHERE batch_date IN (SELECT batch_date FROM topd))
SELECT feed, batch_date, run_id, status, start_ts FROM latest
