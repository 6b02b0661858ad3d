WITH cur_evt AS (
  SELECT e.* FROM claim_event_rows e
  JOIN (SELECT src_filename AS f, max(load_ts) AS m FROM claim_event_rows GROUP BY 1) l
    ON e.src_filename = l.f AND e.load_ts = l.m
), eproj AS (
  SELECT NULLIF(regexp_extract(src_filename, '([^/]+)/[^/]+$', 1), '') AS feed, (CASE WHEN regexp_full_match(trim(COL_1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(COL_1), '%Y-%m-%d') AS DATE) END) AS batch_date, (CASE WHEN COL_4 IS NULL OR COL_4 IN ('', 'NULL') THEN NULL ELSE COL_4 END) AS event_type,
         src_filename, src_file_row_number
  FROM cur_evt
), batches AS (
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
), estats AS (
  SELECT feed, batch_date, count(*) AS n, count_if((event_type IS NOT NULL AND event_type NOT IN ('CREATED', 'UPDATED', 'STATUS_CHANGE', 'PAYMENT', 'NOTE'))) AS bad FROM eproj GROUP BY ALL
)
SELECT b.feed, b.batch_date,
       CASE WHEN COALESCE(s.n, 0) > 0 AND COALESCE(s.bad, 0) <= (SELECT COALESCE(max(threshold), 0) FROM reg1 WHERE control_id = 'C5_EVENT_DOMAIN') THEN 'PASS' ELSE 'FAIL' END AS status,
       false AS blocking, 'WARN' AS severity,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS total_count, CAST(COALESCE(s.bad, 0) AS BIGINT) AS fail_count,
       CAST(NULL AS DOUBLE) AS variance
FROM batches b LEFT JOIN estats s USING (feed, batch_date)
