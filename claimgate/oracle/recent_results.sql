WITH audit1 AS (SELECT run_id, any_value(batch_date) AS abd FROM run_audit GROUP BY 1),
norm AS (
  SELECT r.run_id, COALESCE(r.batch_date, a.abd) AS batch_date, r.control_id, r.status, r.total_count, r.fail_count,
         r.severity, r.control_name, r.variance, r.blocking_flag, r.details, r.executed_sql_hash, r.executed_at
  FROM control_results r LEFT JOIN audit1 a USING (run_id)
), lr AS (
  SELECT NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), '') AS feed, batch_date, run_id, status, start_ts FROM run_audit
  QUALIFY row_number() OVER (PARTITION BY NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), ''), batch_date ORDER BY start_ts DESC, run_id DESC) = 1
), topd AS (SELECT DISTINCT batch_date FROM run_audit ORDER BY batch_date DESC NULLS LAST LIMIT 7),
latest AS (SELECT * FROM lr WHERE batch_date IN (SELECT batch_date FROM topd))
SELECT n.* FROM norm n JOIN latest l USING (run_id) ORDER BY l.batch_date, n.control_id
