WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
)
SELECT src_filename, src_file_row_number, 'batch_date' AS field, CASE WHEN batch_date IS NULL THEN 'type' ELSE 'pattern' END AS rule, batch_date AS value FROM cur_snap WHERE batch_date IS NULL OR (NOT regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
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
