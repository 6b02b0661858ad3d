WITH batches AS (
  SELECT DISTINCT feed, CAST(try_strptime(file_date, '%Y%m%d') AS DATE) AS batch_date
  FROM landed_files WHERE try_strptime(file_date, '%Y%m%d') IS NOT NULL
), lr AS (
  SELECT NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), '') AS feed, batch_date, run_id, status FROM run_audit
  QUALIFY row_number() OVER (PARTITION BY NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), ''), batch_date ORDER BY start_ts DESC, run_id DESC) = 1
)
SELECT feed, batch_date, 'STOPPED' AS reason, run_id AS last_run_id FROM lr WHERE status = 'STARTED'
UNION ALL
SELECT b.feed, b.batch_date, 'NEVER_RUN', CAST(NULL AS VARCHAR) FROM batches b
WHERE NOT EXISTS (SELECT 1 FROM lr WHERE lr.feed = b.feed AND lr.batch_date = b.batch_date)
