SELECT run_id, batch_date, status, record_count, start_ts, end_ts FROM run_audit ORDER BY start_ts DESC, run_id DESC
