WITH cur AS (
  SELECT * FROM claim_snapshot_rows r
  WHERE loaded_at = (SELECT max(loaded_at) FROM claim_snapshot_rows x WHERE x.src_filename = r.src_filename)
),
negative AS (
  SELECT DISTINCT split_part(src_filename, '/', -2) AS feed, TRY_CAST(trim(batch_date) AS DATE) AS batch_date FROM cur
  WHERE regexp_full_match(trim(batch_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND (   (regexp_full_match(trim(claim_amount_incurred), '-([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') AND TRY_CAST(trim(claim_amount_incurred) AS DECIMAL(18,2)) < 0)
         OR (regexp_full_match(trim(paid_amount_to_date), '-([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') AND TRY_CAST(trim(paid_amount_to_date) AS DECIMAL(18,2)) < 0)
         OR (regexp_full_match(trim(reserve_amount), '-([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') AND TRY_CAST(trim(reserve_amount) AS DECIMAL(18,2)) < 0))
)
SELECT a.run_id,
       CASE WHEN EXISTS (SELECT 1 FROM control_results r WHERE r.run_id = a.run_id AND r.severity = 'BLOCK' AND r.status = 'FAIL')
              OR EXISTS (SELECT 1 FROM negative n WHERE n.batch_date = a.batch_date
                         AND n.feed = split_part(split_part(a.file_name, ',', 1), '/', -2))
            THEN 'FAIL' ELSE 'PASS' END AS verdict
FROM run_audit a
