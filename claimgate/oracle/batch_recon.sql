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
), exp AS (
  SELECT CAST(try_strptime(file_date, '%Y%m%d') AS DATE) AS batch_date, sum(trailer_rows) AS expected_rows
  FROM landed_files WHERE dataset = 'snapshot' AND try_strptime(file_date, '%Y%m%d') IS NOT NULL GROUP BY 1
), act AS (SELECT batch_date, count(*) AS n FROM proj GROUP BY 1)
SELECT e.batch_date, CAST(e.expected_rows AS BIGINT) AS expected_rows, CAST(COALESCE(a.n, 0) AS BIGINT) AS actual_rows,
       COALESCE(e.expected_rows = COALESCE(a.n, 0), false) AS ok
FROM exp e LEFT JOIN act a USING (batch_date)
