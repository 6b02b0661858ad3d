WITH feeds AS (SELECT run_id, any_value(NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), '')) AS feed FROM run_audit GROUP BY 1),
per_run AS (
  SELECT f.feed, r.control_id, r.run_id, bool_or(r.status IN ('FAIL', 'ERROR')) AS failed
  FROM control_results r JOIN feeds f USING (run_id) GROUP BY ALL
)
SELECT feed, control_id, CAST(count(*) AS BIGINT) AS runs, CAST(count_if(failed) AS BIGINT) AS failed_runs,
       CAST(count_if(failed) AS DOUBLE) / count(*) AS failure_rate
FROM per_run GROUP BY ALL
