WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
), cur_evt AS (
  SELECT e.* FROM claim_event_rows e
  JOIN (SELECT src_filename AS f, max(load_ts) AS m FROM claim_event_rows GROUP BY 1) l
    ON e.src_filename = l.f AND e.load_ts = l.m
), loaded AS (
  SELECT src_filename, 'snapshot' AS dataset, count(*) AS loaded_rows FROM cur_snap GROUP BY 1
  UNION ALL
  SELECT src_filename, 'events' AS dataset, count(*) AS loaded_rows FROM cur_evt GROUP BY 1
), loads AS (
  SELECT src_filename, count(DISTINCT loaded_at) AS loads FROM claim_snapshot_rows GROUP BY 1
  UNION ALL SELECT src_filename, count(DISTINCT load_ts) FROM claim_event_rows GROUP BY 1
)
SELECT l.src_filename, l.dataset, CAST(l.loaded_rows AS BIGINT) AS loaded_rows, CAST(s.loads AS BIGINT) AS loads
FROM loaded l JOIN loads s USING (src_filename)
