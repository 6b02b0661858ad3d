WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
), t AS (
  SELECT src_filename, unnest([CASE WHEN (NOT (batch_date IS NULL OR batch_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(batch_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(batch_date), '%Y-%m-%d') AS DATE) END) IS NULL) THEN 'batch_date' END, CASE WHEN (NOT (claim_version IS NULL OR claim_version IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(claim_version), '[+-]?[0-9]+') THEN TRY_CAST(trim(claim_version) AS BIGINT) END) IS NULL) THEN 'claim_version' END, CASE WHEN (NOT (loss_date IS NULL OR loss_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(loss_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(loss_date), '%Y-%m-%d') AS DATE) END) IS NULL) THEN 'loss_date' END, CASE WHEN (NOT (report_date IS NULL OR report_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(report_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(report_date), '%Y-%m-%d') AS DATE) END) IS NULL) THEN 'report_date' END, CASE WHEN (NOT (open_date IS NULL OR open_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(open_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(open_date), '%Y-%m-%d') AS DATE) END) IS NULL) THEN 'open_date' END, CASE WHEN (NOT (liability_decision_date IS NULL OR liability_decision_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(liability_decision_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(liability_decision_date), '%Y-%m-%d') AS DATE) END) IS NULL) THEN 'liability_decision_date' END, CASE WHEN (NOT (close_date IS NULL OR close_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(close_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(close_date), '%Y-%m-%d') AS DATE) END) IS NULL) THEN 'close_date' END, CASE WHEN (NOT (status_effective_date IS NULL OR status_effective_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(status_effective_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(status_effective_date), '%Y-%m-%d') AS DATE) END) IS NULL) THEN 'status_effective_date' END, CASE WHEN (NOT (r_tw_date IS NULL OR r_tw_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(r_tw_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(r_tw_date), '%Y-%m-%d') AS DATE) END) IS NULL) THEN 'r_tw_date' END, CASE WHEN (NOT (claim_amount_incurred IS NULL OR claim_amount_incurred IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(claim_amount_incurred), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(claim_amount_incurred) AS DECIMAL(18,2)) END) IS NULL) THEN 'claim_amount_incurred' END, CASE WHEN (NOT (paid_amount_to_date IS NULL OR paid_amount_to_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(paid_amount_to_date), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(paid_amount_to_date) AS DECIMAL(18,2)) END) IS NULL) THEN 'paid_amount_to_date' END, CASE WHEN (NOT (reserve_amount IS NULL OR reserve_amount IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(reserve_amount), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(reserve_amount) AS DECIMAL(18,2)) END) IS NULL) THEN 'reserve_amount' END, CASE WHEN (NOT (ingest_ts IS NULL OR ingest_ts IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(ingest_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(replace(trim(ingest_ts), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) IS NULL) THEN 'ingest_ts' END, CASE WHEN (NOT (last_updated_ts IS NULL OR last_updated_ts IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(last_updated_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(replace(trim(last_updated_ts), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) IS NULL) THEN 'last_updated_ts' END]) AS field
  FROM cur_snap
)
SELECT src_filename, CAST(count(field) AS BIGINT) AS bad_values,
       'untypable values in: ' || array_to_string(list_sort(list_distinct(list(field))), ', ') AS reason
FROM t WHERE field IS NOT NULL GROUP BY 1
