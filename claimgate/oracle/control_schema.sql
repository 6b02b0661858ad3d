WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
), cur_evt AS (
  SELECT e.* FROM claim_event_rows e
  JOIN (SELECT src_filename AS f, max(load_ts) AS m FROM claim_event_rows GROUP BY 1) l
    ON e.src_filename = l.f AND e.load_ts = l.m
), batches AS (
  SELECT DISTINCT feed, CAST(try_strptime(file_date, '%Y%m%d') AS DATE) AS batch_date
  FROM landed_files WHERE try_strptime(file_date, '%Y%m%d') IS NOT NULL
), expected AS (
  SELECT b.feed, b.batch_date, d.dataset,
         'landing/' || b.feed || '/claims_' || d.dataset || '_' || strftime(b.batch_date, '%Y%m%d') || '.csv' AS file_name
  FROM batches b CROSS JOIN (VALUES ('snapshot'), ('events')) d(dataset)
), hc AS (
  SELECT file_name, dataset,
         list_filter(CASE dataset WHEN 'snapshot' THEN ['batch_date', 'claim_id', 'policy_id', 'customer_id', 'loss_date', 'report_date', 'claim_status', 'claim_amount_incurred', 'paid_amount_to_date', 'reserve_amount', 'pii_class'] WHEN 'events' THEN ['batch_date', 'claim_id', 'event_ts', 'event_type', 'old_status', 'new_status', 'amount_delta', 'currency', 'source_system', 'note'] END,
                     lambda x: NOT list_contains(COALESCE(header, []), x)) AS missing,
         header IS NOT NULL AND len(header) > 0 AND dataset IN ('snapshot', 'events') AS has_header
  FROM landed_files
), viol AS (
  SELECT DISTINCT src_filename FROM (SELECT src_filename, src_file_row_number, 'batch_date' AS field, CASE WHEN batch_date IS NULL THEN 'type' ELSE 'pattern' END AS rule, batch_date AS value FROM cur_snap WHERE batch_date IS NULL OR (NOT regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
UNION ALL SELECT src_filename, src_file_row_number, 'claim_id' AS field, CASE WHEN claim_id IS NULL THEN 'type' ELSE 'minLength' END AS rule, claim_id AS value FROM cur_snap WHERE claim_id IS NULL OR (length(claim_id) < 1)
UNION ALL SELECT src_filename, src_file_row_number, 'policy_id' AS field, CASE WHEN policy_id IS NULL THEN 'type' ELSE 'minLength' END AS rule, policy_id AS value FROM cur_snap WHERE policy_id IS NULL OR (length(policy_id) < 1)
UNION ALL SELECT src_filename, src_file_row_number, 'customer_id' AS field, CASE WHEN customer_id IS NULL THEN 'type' ELSE 'minLength' END AS rule, customer_id AS value FROM cur_snap WHERE customer_id IS NULL OR (length(customer_id) < 1)
UNION ALL SELECT src_filename, src_file_row_number, 'loss_date' AS field, CASE WHEN loss_date IS NULL THEN 'type' ELSE 'pattern' END AS rule, loss_date AS value FROM cur_snap WHERE loss_date IS NULL OR (NOT regexp_full_match(loss_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
UNION ALL SELECT src_filename, src_file_row_number, 'report_date' AS field, CASE WHEN report_date IS NULL THEN 'type' ELSE 'pattern' END AS rule, report_date AS value FROM cur_snap WHERE report_date IS NULL OR (NOT regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
UNION ALL SELECT src_filename, src_file_row_number, 'claim_status' AS field, CASE WHEN claim_status IS NULL THEN 'type' ELSE 'enum' END AS rule, claim_status AS value FROM cur_snap WHERE claim_status IS NULL OR (claim_status NOT IN ('OPEN', 'PENDING', 'PAID', 'DENIED', 'CLOSED', 'REOPENED'))
UNION ALL SELECT src_filename, src_file_row_number, 'claim_amount_incurred' AS field, CASE WHEN claim_amount_incurred IS NULL THEN 'type' ELSE 'type' END AS rule, claim_amount_incurred AS value FROM cur_snap WHERE claim_amount_incurred IS NULL OR ((CASE WHEN claim_amount_incurred IS NULL OR trim(claim_amount_incurred) = '' THEN 'BLANK' WHEN regexp_full_match(trim(claim_amount_incurred), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(trim(claim_amount_incurred)), '[+-]?(nan|inf|infinity)') THEN 'NUMBER' ELSE 'TEXT' END) <> 'NUMBER')
UNION ALL SELECT src_filename, src_file_row_number, 'paid_amount_to_date' AS field, CASE WHEN paid_amount_to_date IS NULL THEN 'type' ELSE 'type' END AS rule, paid_amount_to_date AS value FROM cur_snap WHERE paid_amount_to_date IS NULL OR ((CASE WHEN paid_amount_to_date IS NULL OR trim(paid_amount_to_date) = '' THEN 'BLANK' WHEN regexp_full_match(trim(paid_amount_to_date), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(trim(paid_amount_to_date)), '[+-]?(nan|inf|infinity)') THEN 'NUMBER' ELSE 'TEXT' END) <> 'NUMBER')
UNION ALL SELECT src_filename, src_file_row_number, 'reserve_amount' AS field, CASE WHEN reserve_amount IS NULL THEN 'type' ELSE 'type' END AS rule, reserve_amount AS value FROM cur_snap WHERE reserve_amount IS NULL OR ((CASE WHEN reserve_amount IS NULL OR trim(reserve_amount) = '' THEN 'BLANK' WHEN regexp_full_match(trim(reserve_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(trim(reserve_amount)), '[+-]?(nan|inf|infinity)') THEN 'NUMBER' ELSE 'TEXT' END) <> 'NUMBER')
UNION ALL SELECT src_filename, src_file_row_number, 'pii_class' AS field, CASE WHEN pii_class IS NULL THEN 'type' ELSE 'enum' END AS rule, pii_class AS value FROM cur_snap WHERE pii_class IS NULL OR (pii_class NOT IN ('NONE', 'LOW', 'MEDIUM', 'HIGH'))
  UNION ALL SELECT src_filename, src_file_row_number, 'batch_date' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_1 AS value, CASE WHEN COL_1 IS NULL THEN 'type' ELSE CASE WHEN NOT regexp_full_match(COL_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'pattern' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'claim_id' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_2 AS value, CASE WHEN COL_2 IS NULL THEN 'type' ELSE CASE WHEN length(COL_2) < 1 THEN 'minLength' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'event_ts' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_3 AS value, CASE WHEN COL_3 IS NULL THEN 'type' ELSE CAST(NULL AS VARCHAR) END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'event_type' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_4 AS value, CASE WHEN COL_4 IS NULL THEN 'type' ELSE CASE WHEN COL_4 NOT IN ('CREATED', 'UPDATED', 'STATUS_CHANGE', 'PAYMENT', 'NOTE', 'ADJUSTMENT') THEN 'enum' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'currency' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_8 AS value, CASE WHEN COL_8 IS NULL THEN 'type' ELSE CASE WHEN length(COL_8) < 3 THEN 'minLength' WHEN length(COL_8) > 3 THEN 'maxLength' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'source_system' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_9 AS value, CASE WHEN COL_9 IS NULL THEN 'type' ELSE CASE WHEN length(COL_9) < 1 THEN 'minLength' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'note' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_10 AS value, CASE WHEN COL_10 IS NULL THEN 'type' ELSE CAST(NULL AS VARCHAR) END AS rule FROM cur_evt) WHERE rule IS NOT NULL)
), per_file AS (
  SELECT e.feed, e.batch_date,
         hc.file_name IS NULL OR NOT COALESCE(hc.has_header AND len(hc.missing) = 0, false) OR v.src_filename IS NOT NULL AS fails
  FROM expected e LEFT JOIN hc ON hc.file_name = e.file_name LEFT JOIN viol v ON v.src_filename = e.file_name
)
SELECT feed, batch_date, CASE WHEN count_if(fails) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CAST(2 AS BIGINT) AS total_count, CAST(count_if(fails) AS BIGINT) AS fail_count
FROM per_file GROUP BY ALL
