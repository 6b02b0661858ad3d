SELECT run_id, batch_date, control_id, control_name, status, total_count, fail_count, variance, severity, blocking_flag,
       details, executed_sql_hash, COALESCE(executed_at, executed_ts) AS executed_at, executed_ts
FROM control_results
