WITH hc AS (
  SELECT file_name, dataset,
         list_filter(CASE dataset WHEN 'snapshot' THEN ['batch_date', 'claim_id', 'policy_id', 'customer_id', 'loss_date', 'report_date', 'claim_status', 'claim_amount_incurred', 'paid_amount_to_date', 'reserve_amount', 'pii_class'] WHEN 'events' THEN ['batch_date', 'claim_id', 'event_ts', 'event_type', 'old_status', 'new_status', 'amount_delta', 'currency', 'source_system', 'note'] END,
                     lambda x: NOT list_contains(COALESCE(header, []), x)) AS missing,
         header IS NOT NULL AND len(header) > 0 AND dataset IN ('snapshot', 'events') AS has_header
  FROM landed_files
)
SELECT file_name, dataset, missing, COALESCE(has_header AND len(missing) = 0, false) AS passed FROM hc
