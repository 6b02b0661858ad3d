WITH typed AS (
  SELECT split_part(src_filename, '/', -2) AS feed,
         CASE WHEN regexp_full_match(trim(batch_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(batch_date) AS DATE) END AS batch_date,
         nullif(nullif(claim_id, ''), 'NULL') AS claim_id, nullif(nullif(claim_status, ''), 'NULL') AS claim_status, loaded_at, src_filename, src_file_row_number
  FROM claim_snapshot_rows r
  WHERE loaded_at = (SELECT max(loaded_at) FROM claim_snapshot_rows x WHERE x.src_filename = r.src_filename)
),
s AS (
  SELECT *, row_number() OVER (PARTITION BY feed, batch_date, claim_id
                               ORDER BY loaded_at DESC, src_filename DESC, src_file_row_number DESC) AS place
  FROM typed
),
e AS (
  SELECT split_part(src_filename, '/', -2) AS feed,
         CASE WHEN regexp_full_match(trim(COL_1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(COL_1) AS DATE) END AS batch_date,
         nullif(nullif(COL_2, ''), 'NULL') AS claim_id, COL_4 AS event_type, nullif(nullif(COL_6, ''), 'NULL') AS new_status,
         CASE WHEN regexp_full_match(trim(COL_3), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(trim(COL_3) AS TIMESTAMP) END AS event_ts,
         load_ts, src_filename, src_file_row_number
  FROM claim_event_rows r
  WHERE load_ts = (SELECT max(load_ts) FROM claim_event_rows x WHERE x.src_filename = r.src_filename)
),
last_status AS (
  SELECT feed, batch_date, claim_id, new_status,
         row_number() OVER (PARTITION BY feed, batch_date, claim_id
                            ORDER BY event_ts DESC NULLS LAST, load_ts DESC, src_filename DESC, src_file_row_number DESC) AS place
  FROM e WHERE event_type = 'STATUS_CHANGE' AND new_status IS NOT NULL
),
per_claim AS (
  SELECT feed, batch_date, claim_id, count(*) AS event_count FROM e
  WHERE claim_id IS NOT NULL AND batch_date IS NOT NULL GROUP BY ALL
)
SELECT p.feed, p.batch_date, p.claim_id, CASE WHEN s.feed IS NULL THEN 'NO_SNAPSHOT' ELSE 'STATUS_DIFFERS' END AS reason,
       l.new_status AS event_status, s.claim_status AS snapshot_status, p.event_count
FROM per_claim p
LEFT JOIN last_status l ON l.feed = p.feed AND l.batch_date = p.batch_date AND l.claim_id = p.claim_id AND l.place = 1
LEFT JOIN s ON s.feed = p.feed AND s.batch_date = p.batch_date AND s.claim_id = p.claim_id AND s.place = 1
WHERE s.feed IS NULL OR (l.new_status IS NOT NULL AND l.new_status IS DISTINCT FROM s.claim_status)
