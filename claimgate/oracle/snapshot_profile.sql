WITH cur_snap AS (
  SELECT s.* FROM claim_snapshot_rows s
  JOIN (SELECT src_filename AS f, max(loaded_at) AS m FROM claim_snapshot_rows GROUP BY 1) l
    ON s.src_filename = l.f AND s.loaded_at = l.m
), filled AS (
  SELECT NULLIF(regexp_extract(src_filename, '([^/]+)/[^/]+$', 1), '') AS feed,
         coalesce(COLUMNS(* EXCLUDE (src_filename, src_file_row_number, loaded_at)), '')
  FROM cur_snap
), cells AS (
  UNPIVOT filled ON COLUMNS(* EXCLUDE (feed)) INTO NAME field VALUE value
), counted AS (
  SELECT feed, field, CASE WHEN value NOT IN ('', 'NULL') THEN value END AS value, count(*) AS n FROM cells GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, field ORDER BY value IS NULL, n DESC, value) AS place FROM counted
)
SELECT feed, field, CAST(sum(n) AS BIGINT) AS row_count, CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS missing_count,
       count(value) AS distinct_count, max(value) FILTER (place = 1) AS top_value,
       coalesce(max(n) FILTER (place = 1 AND value IS NOT NULL), 0) AS top_count,
       min(length(value)) AS min_length, max(length(value)) AS max_length
FROM ranked GROUP BY feed, field
