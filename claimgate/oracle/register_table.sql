WITH reg_raw AS (
  SELECT *, row_number() OVER () AS ord FROM control_register
), reg_ids AS (
  SELECT *, COALESCE(NULLIF(trim(control_id), ''), NULLIF(trim(id), '')) AS cid FROM reg_raw
), reg AS (
  SELECT cid AS control_id, CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS position,
         lower(COALESCE(NULLIF(trim(type), ''), 'sql')) AS type,
         COALESCE(enabled, true) AS enabled,
         COALESCE(blocking, upper(COALESCE(NULLIF(trim(severity), ''), 'BLOCK')) = 'BLOCK') AS blocking,
         upper(COALESCE(NULLIF(trim(severity), ''), 'BLOCK')) AS severity,
         COALESCE(description, cid) AS description, sql_path,
         CAST(COALESCE(threshold, 0) AS DOUBLE) AS threshold, query, params
  FROM reg_ids WHERE cid IS NOT NULL
), reg1 AS (
  SELECT * FROM reg QUALIFY row_number() OVER (PARTITION BY control_id ORDER BY position) = 1
)
SELECT control_id, position, type, enabled, blocking, severity, description, sql_path, threshold, query FROM reg
