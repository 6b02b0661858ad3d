WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
), proj AS (
  SELECT NULLIF(regexp_extract(src_filename, '([^/]+)/[^/]+$', 1), '') AS feed, (CASE WHEN regexp_full_match(trim(batch_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(batch_date), '%Y-%m-%d') AS DATE) END) AS batch_date,
         (CASE WHEN claim_id IS NULL OR claim_id IN ('', 'NULL') THEN NULL ELSE claim_id END) AS claim_id, (CASE WHEN policy_id IS NULL OR policy_id IN ('', 'NULL') THEN NULL ELSE policy_id END) AS policy_id, (CASE WHEN customer_id IS NULL OR customer_id IN ('', 'NULL') THEN NULL ELSE customer_id END) AS customer_id,
         (CASE WHEN regexp_full_match(trim(claim_amount_incurred), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(claim_amount_incurred) AS DECIMAL(18,2)) END) AS claim_amount_incurred, (CASE WHEN regexp_full_match(trim(paid_amount_to_date), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(paid_amount_to_date) AS DECIMAL(18,2)) END) AS paid_amount_to_date,
         (CASE WHEN regexp_full_match(trim(reserve_amount), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(reserve_amount) AS DECIMAL(18,2)) END) AS reserve_amount, (CASE WHEN regexp_full_match(trim(loss_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(loss_date), '%Y-%m-%d') AS DATE) END) AS loss_date, (CASE WHEN regexp_full_match(trim(report_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(report_date), '%Y-%m-%d') AS DATE) END) AS report_date,
         (CASE WHEN claim_status IS NULL OR claim_status IN ('', 'NULL') THEN NULL ELSE claim_status END) AS claim_status, (CASE WHEN pii_class IS NULL OR pii_class IN ('', 'NULL') THEN NULL ELSE pii_class END) AS pii_class,
         loaded_at, src_filename, src_file_row_number
  FROM cur_snap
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
), sstats AS (
  SELECT feed, batch_date, count(*) AS n, count_if((COALESCE(claim_amount_incurred < 0, false) OR COALESCE(paid_amount_to_date < 0, false) OR COALESCE(reserve_amount < 0, false))) AS neg, count_if((pii_class IS NOT NULL AND pii_class NOT IN ('NONE', 'LOW', 'MEDIUM', 'HIGH'))) AS badpii FROM proj GROUP BY ALL
)
SELECT b.feed, b.batch_date,
       CASE WHEN COALESCE(s.n, 0) > 0 AND COALESCE(s.neg, 0) <= (SELECT COALESCE(max(threshold), 0) FROM reg1 WHERE control_id = 'C2_DQ_NON_NEGATIVE') THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS total_count, CAST(COALESCE(s.neg, 0) AS BIGINT) AS fail_count,
       CAST(NULL AS DOUBLE) AS variance
FROM batches b LEFT JOIN sstats s USING (feed, batch_date)
