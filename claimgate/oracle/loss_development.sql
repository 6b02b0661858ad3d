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
), rows AS (
  SELECT p.* FROM proj p SEMI JOIN batches b ON p.feed = b.feed AND p.batch_date = b.batch_date
), audited AS (
  SELECT run_id, NULLIF(regexp_extract(trim(split_part(file_name, ',', 1)), '([^/]+)/[^/]+$', 1), '') AS feed, batch_date FROM run_audit
), promoted AS (
  SELECT DISTINCT a.feed, a.batch_date FROM audited a SEMI JOIN (FROM promotion_log WHERE status = 'PROMOTED') p ON a.run_id = p.run_id
  SEMI JOIN batches b ON a.feed = b.feed AND a.batch_date = b.batch_date
), latest AS (
  SELECT r.* FROM rows r SEMI JOIN promoted p ON r.feed = p.feed AND r.batch_date = p.batch_date
  QUALIFY row_number() OVER (PARTITION BY feed, batch_date, claim_id
                             ORDER BY loaded_at DESC NULLS LAST, src_filename DESC, src_file_row_number DESC) = 1
), written AS (
  SELECT * FROM latest
  QUALIFY claim_id IS NULL OR row_number() OVER (PARTITION BY batch_date, claim_id
                                                 ORDER BY loaded_at DESC NULLS LAST, src_filename DESC, src_file_row_number DESC) = 1
), dates AS (
  SELECT DISTINCT batch_date AS valuation_date FROM promoted
), current_rows AS (
  SELECT d.valuation_date, w.* FROM dates d JOIN written w ON w.batch_date <= d.valuation_date
  QUALIFY claim_id IS NULL OR row_number() OVER (PARTITION BY d.valuation_date, claim_id ORDER BY w.batch_date DESC) = 1
), state AS (
  SELECT d.valuation_date, CASE WHEN c.batch_date IS NULL THEN s.loss_date ELSE c.loss_date END AS loss_date,
         CASE WHEN c.batch_date IS NULL THEN s.claim_amount_incurred ELSE c.claim_amount_incurred END AS incurred,
         CASE WHEN c.batch_date IS NULL THEN s.paid_amount_to_date ELSE c.paid_amount_to_date END AS paid,
         CASE WHEN c.batch_date IS NULL THEN s.reserve_amount ELSE c.reserve_amount END AS reserve
  FROM dates d CROSS JOIN claim_state s LEFT JOIN current_rows c ON c.valuation_date = d.valuation_date AND c.claim_id = s.claim_id
  UNION ALL
  SELECT valuation_date, loss_date, claim_amount_incurred, paid_amount_to_date, reserve_amount FROM current_rows c
  WHERE claim_id IS NULL OR NOT EXISTS (SELECT 1 FROM claim_state s WHERE s.claim_id = c.claim_id)
)
SELECT valuation_date, CAST(date_trunc('month', loss_date) AS DATE) AS loss_month, count(*) AS claim_count,
       coalesce(sum(incurred), 0) AS incurred, coalesce(sum(paid), 0) AS paid, coalesce(sum(reserve), 0) AS reserve
FROM state GROUP BY ALL
