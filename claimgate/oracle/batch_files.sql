WITH feeds AS (SELECT DISTINCT feed FROM landed_files),
days AS (SELECT CAST(d AS DATE) AS batch_date FROM range(DATE '2026-03-02', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
exp AS (
  SELECT f.feed, d.batch_date, s.dataset,
         'landing/' || f.feed || '/claims_' || s.dataset || '_' || strftime(d.batch_date, '%Y%m%d') || '.csv' AS file_name
  FROM feeds f CROSS JOIN days d CROSS JOIN (VALUES ('snapshot'), ('events')) s(dataset)
)
SELECT e.feed, e.batch_date, e.dataset, e.file_name, e.file_name IN (SELECT file_name FROM landed_files) AS found FROM exp e
