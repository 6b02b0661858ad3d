WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
), t AS (
  SELECT (CASE WHEN (batch_date IS NULL OR batch_date IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(batch_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(batch_date), '%Y-%m-%d') AS DATE) END) END) AS batch_date, (CASE WHEN (source_system IS NULL OR source_system IN ('', 'NULL')) THEN NULL ELSE trim(source_system) END) AS source_system, (CASE WHEN (claim_id IS NULL OR claim_id IN ('', 'NULL')) THEN NULL ELSE trim(claim_id) END) AS claim_id, (CASE WHEN (claim_version IS NULL OR claim_version IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(claim_version), '[+-]?[0-9]+') THEN TRY_CAST(trim(claim_version) AS BIGINT) END) END) AS claim_version, (CASE WHEN (policy_id IS NULL OR policy_id IN ('', 'NULL')) THEN NULL ELSE trim(policy_id) END) AS policy_id, (CASE WHEN (customer_id IS NULL OR customer_id IN ('', 'NULL')) THEN NULL ELSE trim(customer_id) END) AS customer_id, (CASE WHEN (employer_id IS NULL OR employer_id IN ('', 'NULL')) THEN NULL ELSE trim(employer_id) END) AS employer_id, (CASE WHEN (provider_id IS NULL OR provider_id IN ('', 'NULL')) THEN NULL ELSE trim(provider_id) END) AS provider_id, (CASE WHEN (claim_type IS NULL OR claim_type IN ('', 'NULL')) THEN NULL ELSE trim(claim_type) END) AS claim_type, (CASE WHEN (lodgement_channel IS NULL OR lodgement_channel IN ('', 'NULL')) THEN NULL ELSE trim(lodgement_channel) END) AS lodgement_channel, (CASE WHEN (jurisdiction IS NULL OR jurisdiction IN ('', 'NULL')) THEN NULL ELSE trim(jurisdiction) END) AS jurisdiction, (CASE WHEN (loss_date IS NULL OR loss_date IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(loss_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(loss_date), '%Y-%m-%d') AS DATE) END) END) AS loss_date, (CASE WHEN (report_date IS NULL OR report_date IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(report_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(report_date), '%Y-%m-%d') AS DATE) END) END) AS report_date, (CASE WHEN (open_date IS NULL OR open_date IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(open_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(open_date), '%Y-%m-%d') AS DATE) END) END) AS open_date, (CASE WHEN (liability_decision IS NULL OR liability_decision IN ('', 'NULL')) THEN NULL ELSE trim(liability_decision) END) AS liability_decision, (CASE WHEN (liability_decision_date IS NULL OR liability_decision_date IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(liability_decision_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(liability_decision_date), '%Y-%m-%d') AS DATE) END) END) AS liability_decision_date, (CASE WHEN (close_date IS NULL OR close_date IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(close_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(close_date), '%Y-%m-%d') AS DATE) END) END) AS close_date, (CASE WHEN (claim_status IS NULL OR claim_status IN ('', 'NULL')) THEN NULL ELSE trim(claim_status) END) AS claim_status, (CASE WHEN (status_effective_date IS NULL OR status_effective_date IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(status_effective_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(status_effective_date), '%Y-%m-%d') AS DATE) END) END) AS status_effective_date, (CASE WHEN (injury_code IS NULL OR injury_code IN ('', 'NULL')) THEN NULL ELSE trim(injury_code) END) AS injury_code, (CASE WHEN (injury_severity IS NULL OR injury_severity IN ('', 'NULL')) THEN NULL ELSE trim(injury_severity) END) AS injury_severity, (CASE WHEN (r_tw_flag IS NULL OR r_tw_flag IN ('', 'NULL')) THEN NULL ELSE trim(r_tw_flag) END) AS r_tw_flag, (CASE WHEN (r_tw_date IS NULL OR r_tw_date IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(r_tw_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(r_tw_date), '%Y-%m-%d') AS DATE) END) END) AS r_tw_date, (CASE WHEN (claim_amount_incurred IS NULL OR claim_amount_incurred IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(claim_amount_incurred), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(claim_amount_incurred) AS DECIMAL(18,2)) END) END) AS claim_amount_incurred, (CASE WHEN (paid_amount_to_date IS NULL OR paid_amount_to_date IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(paid_amount_to_date), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(paid_amount_to_date) AS DECIMAL(18,2)) END) END) AS paid_amount_to_date, (CASE WHEN (reserve_amount IS NULL OR reserve_amount IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(reserve_amount), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(reserve_amount) AS DECIMAL(18,2)) END) END) AS reserve_amount, (CASE WHEN (currency IS NULL OR currency IN ('', 'NULL')) THEN NULL ELSE trim(currency) END) AS currency, (CASE WHEN (sensitive_flag IS NULL OR sensitive_flag IN ('', 'NULL')) THEN NULL ELSE trim(sensitive_flag) END) AS sensitive_flag, (CASE WHEN (pii_class IS NULL OR pii_class IN ('', 'NULL')) THEN NULL ELSE trim(pii_class) END) AS pii_class, (CASE WHEN (record_hash IS NULL OR record_hash IN ('', 'NULL')) THEN NULL ELSE trim(record_hash) END) AS record_hash, (CASE WHEN (ingest_ts IS NULL OR ingest_ts IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(ingest_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(replace(trim(ingest_ts), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) END) AS ingest_ts, (CASE WHEN (last_updated_ts IS NULL OR last_updated_ts IN ('', 'NULL')) THEN NULL ELSE (CASE WHEN regexp_full_match(trim(last_updated_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(replace(trim(last_updated_ts), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) END) AS last_updated_ts, src_filename, src_file_row_number, loaded_at, ((NOT (batch_date IS NULL OR batch_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(batch_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(batch_date), '%Y-%m-%d') AS DATE) END) IS NULL) OR (NOT (claim_version IS NULL OR claim_version IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(claim_version), '[+-]?[0-9]+') THEN TRY_CAST(trim(claim_version) AS BIGINT) END) IS NULL) OR (NOT (loss_date IS NULL OR loss_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(loss_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(loss_date), '%Y-%m-%d') AS DATE) END) IS NULL) OR (NOT (report_date IS NULL OR report_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(report_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(report_date), '%Y-%m-%d') AS DATE) END) IS NULL) OR (NOT (open_date IS NULL OR open_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(open_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(open_date), '%Y-%m-%d') AS DATE) END) IS NULL) OR (NOT (liability_decision_date IS NULL OR liability_decision_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(liability_decision_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(liability_decision_date), '%Y-%m-%d') AS DATE) END) IS NULL) OR (NOT (close_date IS NULL OR close_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(close_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(close_date), '%Y-%m-%d') AS DATE) END) IS NULL) OR (NOT (status_effective_date IS NULL OR status_effective_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(status_effective_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(status_effective_date), '%Y-%m-%d') AS DATE) END) IS NULL) OR (NOT (r_tw_date IS NULL OR r_tw_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(r_tw_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(r_tw_date), '%Y-%m-%d') AS DATE) END) IS NULL) OR (NOT (claim_amount_incurred IS NULL OR claim_amount_incurred IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(claim_amount_incurred), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(claim_amount_incurred) AS DECIMAL(18,2)) END) IS NULL) OR (NOT (paid_amount_to_date IS NULL OR paid_amount_to_date IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(paid_amount_to_date), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(paid_amount_to_date) AS DECIMAL(18,2)) END) IS NULL) OR (NOT (reserve_amount IS NULL OR reserve_amount IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(reserve_amount), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(trim(reserve_amount) AS DECIMAL(18,2)) END) IS NULL) OR (NOT (ingest_ts IS NULL OR ingest_ts IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(ingest_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(replace(trim(ingest_ts), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) IS NULL) OR (NOT (last_updated_ts IS NULL OR last_updated_ts IN ('', 'NULL')) AND (CASE WHEN regexp_full_match(trim(last_updated_ts), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(replace(trim(last_updated_ts), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) IS NULL)) AS bad FROM cur_snap
), rejected AS (SELECT DISTINCT src_filename FROM t WHERE bad)
SELECT batch_date, source_system, claim_id, claim_version, policy_id, customer_id, employer_id, provider_id, claim_type, lodgement_channel, jurisdiction, loss_date, report_date, open_date, liability_decision, liability_decision_date, close_date, claim_status, status_effective_date, injury_code, injury_severity, r_tw_flag, r_tw_date, claim_amount_incurred, paid_amount_to_date, reserve_amount, currency, sensitive_flag, pii_class, record_hash, ingest_ts, last_updated_ts, src_filename, src_file_row_number, loaded_at
FROM t WHERE src_filename NOT IN (SELECT src_filename FROM rejected)
