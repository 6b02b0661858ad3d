WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
), cur_evt AS (
  SELECT e.* FROM claim_event_rows e
  JOIN (SELECT src_filename AS f, max(load_ts) AS m FROM claim_event_rows GROUP BY 1) l
    ON e.src_filename = l.f AND e.load_ts = l.m
)
SELECT src_filename, src_file_row_number, 'batch_date' AS field, 'required' AS rule FROM cur_snap WHERE batch_date IS NULL OR batch_date = ''
UNION ALL SELECT src_filename, src_file_row_number, 'claim_id' AS field, 'required' AS rule FROM cur_snap WHERE claim_id IS NULL OR claim_id = ''
UNION ALL SELECT src_filename, src_file_row_number, 'policy_id' AS field, 'required' AS rule FROM cur_snap WHERE policy_id IS NULL OR policy_id = ''
UNION ALL SELECT src_filename, src_file_row_number, 'customer_id' AS field, 'required' AS rule FROM cur_snap WHERE customer_id IS NULL OR customer_id = ''
UNION ALL SELECT src_filename, src_file_row_number, 'loss_date' AS field, 'required' AS rule FROM cur_snap WHERE loss_date IS NULL OR loss_date = ''
UNION ALL SELECT src_filename, src_file_row_number, 'report_date' AS field, 'required' AS rule FROM cur_snap WHERE report_date IS NULL OR report_date = ''
UNION ALL SELECT src_filename, src_file_row_number, 'claim_status' AS field, 'required' AS rule FROM cur_snap WHERE claim_status IS NULL OR claim_status = ''
UNION ALL SELECT src_filename, src_file_row_number, 'claim_amount_incurred' AS field, 'required' AS rule FROM cur_snap WHERE claim_amount_incurred IS NULL OR claim_amount_incurred = '' OR trim(claim_amount_incurred) = ''
UNION ALL SELECT src_filename, src_file_row_number, 'paid_amount_to_date' AS field, 'required' AS rule FROM cur_snap WHERE paid_amount_to_date IS NULL OR paid_amount_to_date = '' OR trim(paid_amount_to_date) = ''
UNION ALL SELECT src_filename, src_file_row_number, 'reserve_amount' AS field, 'required' AS rule FROM cur_snap WHERE reserve_amount IS NULL OR reserve_amount = '' OR trim(reserve_amount) = ''
UNION ALL SELECT src_filename, src_file_row_number, 'pii_class' AS field, 'required' AS rule FROM cur_snap WHERE pii_class IS NULL OR pii_class = ''
UNION ALL SELECT src_filename, src_file_row_number, 'batch_date', 'required' FROM cur_evt WHERE COL_1 IS NULL OR COL_1 = ''
UNION ALL SELECT src_filename, src_file_row_number, 'claim_id', 'required' FROM cur_evt WHERE COL_2 IS NULL OR COL_2 = ''
UNION ALL SELECT src_filename, src_file_row_number, 'event_ts', 'required' FROM cur_evt WHERE COL_3 IS NULL OR COL_3 = ''
UNION ALL SELECT src_filename, src_file_row_number, 'event_type', 'required' FROM cur_evt WHERE COL_4 IS NULL OR COL_4 = ''
UNION ALL SELECT src_filename, src_file_row_number, 'currency', 'required' FROM cur_evt WHERE COL_8 IS NULL OR COL_8 = ''
UNION ALL SELECT src_filename, src_file_row_number, 'source_system', 'required' FROM cur_evt WHERE COL_9 IS NULL OR COL_9 = ''
UNION ALL SELECT src_filename, src_file_row_number, 'note', 'required' FROM cur_evt WHERE COL_10 IS NULL OR COL_10 = ''
