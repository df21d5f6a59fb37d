, new_rows AS (
  SELECT (SELECT coalesce(max(id), 0) FROM file_log) + row_number() OVER (ORDER BY file_name) AS id,
         file_name, info_type, data_format, file_date, file_date_computed,
         (SELECT run_ts FROM run) AS create_dt, (SELECT run_ts FROM run) AS processing_dt,
         CASE WHEN error IS NOT NULL THEN error WHEN size_bytes = 0 THEN 'unreadable' END AS error
  FROM validated
)
SELECT id, file_name, info_type, data_format, file_date, file_date_computed, create_dt,
       CASE WHEN processing_dt IS NULL AND error IS NULL THEN (SELECT run_ts FROM run) ELSE processing_dt END,
       CASE WHEN processing_dt IS NULL AND error IS NULL THEN 'interrupted' ELSE error END
FROM file_log
UNION ALL SELECT * FROM new_rows
