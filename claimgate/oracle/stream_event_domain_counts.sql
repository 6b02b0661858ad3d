WITH cur_evt AS (
  SELECT e.* FROM claim_event_rows e
  JOIN (SELECT src_filename AS f, max(load_ts) AS m FROM claim_event_rows GROUP BY 1) l
    ON e.src_filename = l.f AND e.load_ts = l.m
), x AS (
  SELECT NULLIF(regexp_extract(src_filename, '([^/]+)/[^/]+$', 1), '') AS feed, (CASE WHEN regexp_full_match(trim(COL_1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(COL_1), '%Y-%m-%d') AS DATE) END) AS batch_day,
         NOT (COL_4 IS NULL OR COL_4 IN ('', 'NULL')) AND COL_4 NOT IN ('CREATED', 'UPDATED', 'STATUS_CHANGE', 'PAYMENT', 'NOTE') AS unknown
  FROM cur_evt
)
SELECT feed, batch_day, CAST(count(*) AS BIGINT) AS event_rows, CAST(count_if(unknown) AS BIGINT) AS unknown_type_rows
FROM x WHERE batch_day IS NOT NULL GROUP BY ALL
