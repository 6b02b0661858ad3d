SELECT column_name, CAST(position AS INTEGER) AS position, sensitivity FROM (VALUES
  ('batch_date', 1, NULL), ('source_system', 2, NULL), ('claim_id', 3, 'LOW'), ('claim_version', 4, NULL),
  ('policy_id', 5, 'LOW'), ('customer_id', 6, 'MEDIUM'), ('employer_id', 7, NULL), ('provider_id', 8, 'LOW'),
  ('claim_type', 9, NULL), ('lodgement_channel', 10, NULL), ('jurisdiction', 11, NULL), ('loss_date', 12, NULL),
  ('report_date', 13, NULL), ('open_date', 14, NULL), ('liability_decision', 15, NULL),
  ('liability_decision_date', 16, NULL), ('close_date', 17, NULL), ('claim_status', 18, NULL),
  ('status_effective_date', 19, NULL), ('injury_code', 20, NULL), ('injury_severity', 21, NULL),
  ('r_tw_flag', 22, NULL), ('r_tw_date', 23, NULL), ('claim_amount_incurred', 24, NULL),
  ('paid_amount_to_date', 25, NULL), ('reserve_amount', 26, NULL), ('currency', 27, NULL),
  ('sensitive_flag', 28, NULL), ('pii_class', 29, NULL), ('record_hash', 30, NULL), ('ingest_ts', 31, NULL),
  ('last_updated_ts', 32, NULL)
) t(column_name, position, sensitivity)
