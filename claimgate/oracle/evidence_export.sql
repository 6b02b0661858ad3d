WITH rc AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM control_results) GROUP BY 1),
ec AS (SELECT run_id, count(*) AS n FROM claim_exceptions GROUP BY 1)
SELECT a.run_id, CAST(COALESCE(rc.n, 0) AS BIGINT) AS result_count, CAST(COALESCE(ec.n, 0) AS BIGINT) AS exception_count
FROM run_audit a LEFT JOIN rc USING (run_id) LEFT JOIN ec USING (run_id)
