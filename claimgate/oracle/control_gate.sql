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
), prior AS (SELECT * FROM blk WHERE control_id <> 'C7_PROMOTION_GATE'),
agg AS (
  SELECT run_id, count_if(is_blocking) AS total, count_if(is_blocking AND status IN ('FAIL', 'ERROR')) AS fails,
         string_agg(CASE WHEN is_blocking AND status IN ('FAIL', 'ERROR') THEN control_id END, ', '
                    ORDER BY COALESCE(reg_pos, 2147483647), control_id) AS ids
  FROM prior GROUP BY 1
), runs AS (SELECT DISTINCT run_id FROM control_results)
SELECT r.run_id, CASE WHEN COALESCE(a.fails, 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CAST(COALESCE(a.total, 0) AS BIGINT) AS total_count, CAST(COALESCE(a.fails, 0) AS BIGINT) AS fail_count,
       NULLIF(a.ids, '') AS failed_ids
FROM runs r LEFT JOIN agg a USING (run_id)
