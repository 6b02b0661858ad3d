WITH cur_evt AS (
  SELECT e.* FROM claim_event_rows e
  JOIN (SELECT src_filename AS f, max(load_ts) AS m FROM claim_event_rows GROUP BY 1) l
    ON e.src_filename = l.f AND e.load_ts = l.m
)
SELECT src_filename, src_file_row_number, 'batch_date' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_1 AS value, CASE WHEN COL_1 IS NULL THEN 'type' ELSE CASE WHEN NOT regexp_full_match(COL_1, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'pattern' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'claim_id' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_2 AS value, CASE WHEN COL_2 IS NULL THEN 'type' ELSE CASE WHEN length(COL_2) < 1 THEN 'minLength' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'event_ts' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_3 AS value, CASE WHEN COL_3 IS NULL THEN 'type' ELSE CAST(NULL AS VARCHAR) END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'event_type' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_4 AS value, CASE WHEN COL_4 IS NULL THEN 'type' ELSE CASE WHEN COL_4 NOT IN ('CREATED', 'UPDATED', 'STATUS_CHANGE', 'PAYMENT', 'NOTE', 'ADJUSTMENT') THEN 'enum' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'currency' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_8 AS value, CASE WHEN COL_8 IS NULL THEN 'type' ELSE CASE WHEN length(COL_8) < 3 THEN 'minLength' WHEN length(COL_8) > 3 THEN 'maxLength' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'source_system' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_9 AS value, CASE WHEN COL_9 IS NULL THEN 'type' ELSE CASE WHEN length(COL_9) < 1 THEN 'minLength' END END AS rule FROM cur_evt) WHERE rule IS NOT NULL
UNION ALL SELECT src_filename, src_file_row_number, 'note' AS field, rule, value FROM (SELECT src_filename, src_file_row_number, COL_10 AS value, CASE WHEN COL_10 IS NULL THEN 'type' ELSE CAST(NULL AS VARCHAR) END AS rule FROM cur_evt) WHERE rule IS NOT NULL
