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
), batches AS (
  SELECT DISTINCT feed, CAST(try_strptime(file_date, '%Y%m%d') AS DATE) AS batch_date
  FROM landed_files WHERE try_strptime(file_date, '%Y%m%d') IS NOT NULL
), expected AS (
  SELECT b.feed, b.batch_date, d.dataset,
         'landing/' || b.feed || '/claims_' || d.dataset || '_' || strftime(b.batch_date, '%Y%m%d') || '.csv' AS file_name
  FROM batches b CROSS JOIN (VALUES ('snapshot'), ('events')) d(dataset)
), per_file AS (
  SELECT e.feed, e.batch_date, f.file_name IS NOT NULL AND f.trailer_rows IS NOT NULL AS comparable,
         f.trailer_rows, COALESCE(l.loaded_rows, 0) AS loaded_rows
  FROM expected e LEFT JOIN landed_files f ON f.file_name = e.file_name
  LEFT JOIN loaded l ON l.src_filename = e.file_name AND l.dataset = e.dataset
), per_batch AS (
  SELECT feed, batch_date,
         count_if(NOT comparable OR trailer_rows <> loaded_rows) AS fails,
         sum(CASE WHEN comparable THEN abs(loaded_rows - trailer_rows) ELSE 0 END) AS var
  FROM per_file GROUP BY ALL
)
SELECT feed, batch_date, CASE WHEN fails > 0 THEN 'FAIL' ELSE 'PASS' END AS status, CAST(2 AS BIGINT) AS total_count,
       CAST(fails AS BIGINT) AS fail_count, CAST(COALESCE(var, 0) AS DOUBLE) AS variance
FROM per_batch
