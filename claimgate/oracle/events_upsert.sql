WITH cur_evt AS (
  SELECT e.* FROM claim_event_rows e
  JOIN (SELECT src_filename AS f, max(load_ts) AS m FROM claim_event_rows GROUP BY 1) l
    ON e.src_filename = l.f AND e.load_ts = l.m
), typed AS (
  SELECT (CASE WHEN COL_2 IS NULL OR COL_2 IN ('', 'NULL') THEN NULL ELSE COL_2 END) AS claim_id, (CASE WHEN regexp_full_match(trim((CASE WHEN COL_3 IS NULL OR COL_3 IN ('', 'NULL') THEN NULL ELSE COL_3 END)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(replace(trim((CASE WHEN COL_3 IS NULL OR COL_3 IN ('', 'NULL') THEN NULL ELSE COL_3 END)), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END) AS event_ts, (CASE WHEN COL_4 IS NULL OR COL_4 IN ('', 'NULL') THEN NULL ELSE COL_4 END) AS event_type,
         (CASE WHEN regexp_full_match(trim((CASE WHEN COL_1 IS NULL OR COL_1 IN ('', 'NULL') THEN NULL ELSE COL_1 END)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim((CASE WHEN COL_1 IS NULL OR COL_1 IN ('', 'NULL') THEN NULL ELSE COL_1 END)), '%Y-%m-%d') AS DATE) END) AS batch_date, (CASE WHEN COL_5 IS NULL OR COL_5 IN ('', 'NULL') THEN NULL ELSE COL_5 END) AS old_status, (CASE WHEN COL_6 IS NULL OR COL_6 IN ('', 'NULL') THEN NULL ELSE COL_6 END) AS new_status,
         TRY_CAST(trim((CASE WHEN COL_7 IS NULL OR COL_7 IN ('', 'NULL') THEN NULL ELSE COL_7 END)) AS DECIMAL(18,2)) AS amount_delta, (CASE WHEN COL_8 IS NULL OR COL_8 IN ('', 'NULL') THEN NULL ELSE COL_8 END) AS currency,
         (CASE WHEN COL_9 IS NULL OR COL_9 IN ('', 'NULL') THEN NULL ELSE COL_9 END) AS source_system, (CASE WHEN COL_10 IS NULL OR COL_10 IN ('', 'NULL') THEN NULL ELSE COL_10 END) AS note, load_ts AS loaded_at, src_filename, src_file_row_number
  FROM cur_evt
)
SELECT claim_id, event_ts, event_type, batch_date, old_status, new_status, amount_delta, currency, source_system, note, loaded_at
FROM typed WHERE claim_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id, event_ts, event_type
                           ORDER BY loaded_at DESC, src_filename DESC, src_file_row_number DESC) = 1
