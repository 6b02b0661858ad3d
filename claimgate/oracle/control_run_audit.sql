WITH batches AS (
  SELECT DISTINCT feed, CAST(try_strptime(file_date, '%Y%m%d') AS DATE) AS batch_date
  FROM landed_files WHERE try_strptime(file_date, '%Y%m%d') IS NOT NULL
), reg_raw AS (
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
), runs AS (
  SELECT NULLIF(regexp_extract(split_part(file_name, ',', 1), '([^/]+)/[^/]+$', 1), '') AS feed, batch_date, count(*) AS n FROM run_audit GROUP BY ALL
), mr AS (
  SELECT COALESCE((SELECT max(TRY_CAST(p.value AS DOUBLE)) FROM reg1, unnest(params) AS t(p)
                   WHERE control_id = 'C6_RUN_AUDIT' AND p.name = 'min_rows'), 1) AS min_rows
)
SELECT b.feed, b.batch_date,
       CASE WHEN COALESCE(r.n, 0) < (SELECT min_rows FROM mr) THEN 'FAIL' ELSE 'PASS' END AS status,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS total_count,
       CAST(CASE WHEN COALESCE(r.n, 0) < (SELECT min_rows FROM mr) THEN 1 ELSE 0 END AS BIGINT) AS fail_count,
       CAST(NULL AS DOUBLE) AS variance
FROM batches b LEFT JOIN runs r USING (feed, batch_date)
