WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
), cur_evt AS (
  SELECT e.* FROM claim_event_rows e
  JOIN (SELECT src_filename AS f, max(load_ts) AS m FROM claim_event_rows GROUP BY 1) l
    ON e.src_filename = l.f AND e.load_ts = l.m
), longr AS (
  SELECT src_filename, src_file_row_number, 'claim_amount_incurred' AS field, claim_amount_incurred AS raw FROM cur_snap
  UNION ALL SELECT src_filename, src_file_row_number, 'paid_amount_to_date', paid_amount_to_date FROM cur_snap
  UNION ALL SELECT src_filename, src_file_row_number, 'reserve_amount', reserve_amount FROM cur_snap
  UNION ALL SELECT src_filename, src_file_row_number, 'amount_delta', COL_7 FROM cur_evt
)
SELECT src_filename, src_file_row_number, field, raw, (CASE WHEN raw IS NULL OR trim(raw) = '' THEN 'BLANK' WHEN regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(trim(raw)), '[+-]?(nan|inf)') THEN 'NUMBER' ELSE 'TEXT' END) AS kind,
       CASE WHEN (CASE WHEN raw IS NULL OR trim(raw) = '' THEN 'BLANK' WHEN regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(trim(raw)), '[+-]?(nan|inf)') THEN 'NUMBER' ELSE 'TEXT' END) = 'NUMBER' THEN TRY_CAST(trim(raw) AS DOUBLE) END AS number
FROM longr
