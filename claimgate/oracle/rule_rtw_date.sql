WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
)
SELECT 'DQ003' AS rule_id, 'WARN' AS severity,
       CAST(count_if(upper(trim(r_tw_flag)) = 'TRUE' AND (r_tw_date IS NULL OR r_tw_date IN ('', 'NULL'))) AS BIGINT) AS fail_count FROM cur_snap
