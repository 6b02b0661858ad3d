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
), enr AS (
  SELECT n.run_id, n.batch_date, n.control_id, upper(n.status) AS status, upper(COALESCE(n.severity, g.severity)) AS severity,
         COALESCE(n.blocking_flag, g.blocking) AS blocking_flag, upper(g.type) AS control_type, g.description,
         n.total_count, n.fail_count, n.variance, n.details, n.executed_sql_hash, n.executed_at
  FROM norm n LEFT JOIN reg1 g ON g.control_id = n.control_id
)
SELECT run_id, control_id, total_count AS total_record_count, fail_count AS failed_record_count,
       total_count - fail_count AS passed_record_count FROM enr
