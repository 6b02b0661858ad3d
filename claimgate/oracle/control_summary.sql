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
), res AS (SELECT DISTINCT * FROM control_results),
blk AS (
  SELECT r.*, COALESCE(r.blocking_flag, g.blocking, false) AS is_blocking, g.position AS reg_pos
  FROM res r LEFT JOIN reg1 g ON g.control_id = r.control_id
)
SELECT run_id, CAST(count(*) AS BIGINT) AS total, CAST(count_if(status = 'PASS') AS BIGINT) AS passed,
       CAST(count_if(status = 'FAIL') AS BIGINT) AS failed, CAST(count_if(status = 'SKIP') AS BIGINT) AS skipped,
       CAST(count_if(status = 'ERROR') AS BIGINT) AS errored,
       CAST(count_if(is_blocking AND status IN ('FAIL', 'ERROR')) AS BIGINT) AS blocking_failures
FROM blk GROUP BY 1
