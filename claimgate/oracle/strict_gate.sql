WITH res AS (SELECT DISTINCT * FROM control_results),
agg AS (SELECT run_id, count(*) AS total, count_if(status IN ('FAIL', 'ERROR')) AS fails
        FROM res WHERE control_id <> 'C7_PROMOTION_GATE' GROUP BY 1),
runs AS (SELECT DISTINCT run_id FROM control_results)
SELECT r.run_id, CASE WHEN COALESCE(a.fails, 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CAST(COALESCE(a.total, 0) AS BIGINT) AS total_count, CAST(COALESCE(a.fails, 0) AS BIGINT) AS fail_count
FROM runs r LEFT JOIN agg a USING (run_id)
