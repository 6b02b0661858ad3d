WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
)
SELECT 'DQ002' AS rule_id, 'BLOCK' AS severity,
       CAST(count_if(claim_status = 'CLOSED' AND (close_date IS NULL OR close_date IN ('', 'NULL'))) AS BIGINT) AS fail_count FROM cur_snap
