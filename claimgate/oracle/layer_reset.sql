SELECT 'claim_snapshot_rows' AS table_name, CAST(0 AS BIGINT) AS rows_after
UNION ALL SELECT 'claim_event_rows', 0 UNION ALL SELECT 'claim_state', 0 UNION ALL SELECT 'claims_mart', 0
UNION ALL SELECT 'run_audit', count(*) FROM run_audit
UNION ALL SELECT 'control_results', count(*) FROM control_results
UNION ALL SELECT 'claim_exceptions', count(*) FROM claim_exceptions
UNION ALL SELECT 'promotion_log', count(*) FROM promotion_log
