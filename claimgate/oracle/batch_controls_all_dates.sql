WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
), cur_evt AS (
  SELECT e.* FROM claim_event_rows e
  JOIN (SELECT src_filename AS f, max(load_ts) AS m FROM claim_event_rows GROUP BY 1) l
    ON e.src_filename = l.f AND e.load_ts = l.m
), proj AS (
  SELECT NULLIF(regexp_extract(src_filename, '([^/]+)/[^/]+$', 1), '') AS feed, (CASE WHEN regexp_full_match(trim(batch_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(batch_date), '%Y-%m-%d') AS DATE) END) AS batch_date,
         (CASE WHEN claim_id IS NULL OR claim_id IN ('', 'NULL') THEN NULL ELSE claim_id END) AS claim_id, (CASE WHEN policy_id IS NULL OR policy_id IN ('', 'NULL') THEN NULL ELSE policy_id END) AS policy_id, (CASE WHEN customer_id IS NULL OR customer_id IN ('', 'NULL') THEN NULL ELSE customer_id END) AS customer_id,
         (CASE WHEN regexp_full_match(trim(claim_amount_incurred), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(claim_amount_incurred) AS DECIMAL(18,2)) END) AS claim_amount_incurred, (CASE WHEN regexp_full_match(trim(paid_amount_to_date), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(paid_amount_to_date) AS DECIMAL(18,2)) END) AS paid_amount_to_date,
         (CASE WHEN regexp_full_match(trim(reserve_amount), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(reserve_amount) AS DECIMAL(18,2)) END) AS reserve_amount, (CASE WHEN regexp_full_match(trim(loss_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(loss_date), '%Y-%m-%d') AS DATE) END) AS loss_date, (CASE WHEN regexp_full_match(trim(report_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(report_date), '%Y-%m-%d') AS DATE) END) AS report_date,
         (CASE WHEN claim_status IS NULL OR claim_status IN ('', 'NULL') THEN NULL ELSE claim_status END) AS claim_status, (CASE WHEN pii_class IS NULL OR pii_class IN ('', 'NULL') THEN NULL ELSE pii_class END) AS pii_class,
         loaded_at, src_filename, src_file_row_number
  FROM cur_snap
), eproj AS (
  SELECT NULLIF(regexp_extract(src_filename, '([^/]+)/[^/]+$', 1), '') AS feed, (CASE WHEN regexp_full_match(trim(COL_1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(COL_1), '%Y-%m-%d') AS DATE) END) AS batch_date, (CASE WHEN COL_4 IS NULL OR COL_4 IN ('', 'NULL') THEN NULL ELSE COL_4 END) AS event_type,
         src_filename, src_file_row_number
  FROM cur_evt
), batches AS (
  SELECT DISTINCT feed, CAST(try_strptime(file_date, '%Y%m%d') AS DATE) AS batch_date
  FROM landed_files WHERE try_strptime(file_date, '%Y%m%d') IS NOT NULL
), sstats AS (
  SELECT feed, batch_date, count(*) AS n, count_if((COALESCE(claim_amount_incurred < 0, false) OR COALESCE(paid_amount_to_date < 0, false) OR COALESCE(reserve_amount < 0, false))) AS neg, count_if((pii_class IS NOT NULL AND pii_class NOT IN ('NONE', 'LOW', 'MEDIUM', 'HIGH'))) AS badpii FROM proj GROUP BY ALL
), grp AS (
  SELECT feed, batch_date, NULLIF(upper(trim(claim_id)), '') AS k, count(*) AS n FROM proj WHERE NULLIF(upper(trim(claim_id)), '') IS NOT NULL GROUP BY ALL HAVING count(*) > 1
), dups AS (
  SELECT feed, batch_date, sum(n - 1) AS surplus, count(*) AS groups,
         string_agg(k, ', ' ORDER BY k) FILTER (WHERE rk <= 100) AS keys
  FROM (SELECT *, row_number() OVER (PARTITION BY feed, batch_date ORDER BY k) AS rk FROM grp) GROUP BY ALL
), estats AS (
  SELECT feed, batch_date, count(*) AS n, count_if((event_type IS NOT NULL AND event_type NOT IN ('CREATED', 'UPDATED', 'STATUS_CHANGE', 'PAYMENT', 'NOTE'))) AS bad FROM eproj GROUP BY ALL
)
SELECT b.feed, b.batch_date,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS snapshot_rows, CAST(COALESCE(s.neg, 0) AS BIGINT) AS negative_rows,
       CAST(COALESCE(s.badpii, 0) AS BIGINT) AS bad_pii_rows, CAST(COALESCE(d.surplus, 0) AS BIGINT) AS duplicate_surplus,
       CAST(COALESCE(d.groups, 0) AS BIGINT) AS duplicate_groups, CAST(COALESCE(e.n, 0) AS BIGINT) AS event_rows,
       CAST(COALESCE(e.bad, 0) AS BIGINT) AS bad_event_type_rows
FROM batches b LEFT JOIN sstats s USING (feed, batch_date) LEFT JOIN dups d USING (feed, batch_date)
LEFT JOIN estats e USING (feed, batch_date)
