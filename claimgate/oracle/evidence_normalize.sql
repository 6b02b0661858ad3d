WITH audit1 AS (SELECT run_id, any_value(batch_date) AS abd FROM run_audit GROUP BY 1),
norm AS (
  SELECT r.run_id, COALESCE(r.batch_date, a.abd) AS batch_date, r.control_id, r.status, r.total_count, r.fail_count,
         r.severity, r.control_name, r.variance, r.blocking_flag, r.details, r.executed_sql_hash, r.executed_at
  FROM control_results r LEFT JOIN audit1 a USING (run_id)
)
SELECT * FROM norm
