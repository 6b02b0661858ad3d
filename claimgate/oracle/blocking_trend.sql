WITH reg_raw AS (
  SELECT *, row_number() OVER () AS ord FROM control_register
), reg_ids AS (
  SELECT *, COALESCE(NULLIF(trim(control_id), ''), NULLIF(trim(id), '')) AS cid FROM reg_raw
), reg AS (
  SELECT cid AS control_id, CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS position,
         lower(COALESCE(NULLIF(trim(type), ''), 'sql')) AS type,
         COALESCE(enabled, true) AS enabled,
         COALESCE(blocking, upper(COALESCE(NULLIF(trim(severity), ''), 'BLOCK')) = 'BLOCK') AS blocking,
         upper(COALESCE(NULLIF(trim(severity), ''), 'BLOCK')) AS severity,
         COALESCE(description, cid) AS description, sql_path,
         CAST(COALESCE(threshold, 0) AS DOUBLE) AS threshold, query, params
  FROM reg_ids WHERE cid IS NOT NULL
), reg1 AS (
  SELECT * FROM reg QUALIFY row_number() OVER (PARTITION BY control_id ORDER BY position) = 1
), audit1 AS (SELECT run_id, any_value(batch_date) AS abd FROM run_audit GROUP BY 1),
norm AS (
  SELECT r.run_id, COALESCE(r.batch_date, a.abd) AS batch_date, r.control_id, r.status, r.total_count, r.fail_count,
         r.severity, r.control_name, r.variance, r.blocking_flag, r.details, r.executed_sql_hash, r.executed_at
  FROM control_results r LEFT JOIN audit1 a USING (run_id)
), lr AS (
  SELECT NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), '') AS feed, batch_date, run_id, status, start_ts FROM run_audit
  QUALIFY row_number() OVER (PARTITION BY NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), ''), batch_date ORDER BY start_ts DESC, run_id DESC) = 1
), topd AS (SELECT DISTINCT batch_date FROM run_audit ORDER BY batch_date DESC NULLS LAST LIMIT 7),
latest AS (SELECT * FROM lr WHERE batch_date IN (SELECT batch_date FROM topd)), recent AS (SELECT n.* FROM norm n JOIN latest l USING (run_id)),
renr AS (
  SELECT n.batch_date, upper(n.status) AS status, COALESCE(n.blocking_flag, g.blocking) AS blocking_flag, n.variance
  FROM recent n LEFT JOIN reg1 g ON g.control_id = n.control_id WHERE n.batch_date IS NOT NULL
)
SELECT batch_date, CAST(count_if(status IN ('FAIL', 'ERROR') AND COALESCE(blocking_flag, false)) AS BIGINT) AS blocking_failures FROM renr GROUP BY 1
