SELECT (SELECT coalesce(max(id), 0) FROM file_log) + row_number() OVER (ORDER BY file_name) AS id,
       file_name, info_type, data_format, file_date, CAST(NULL AS DATE) AS file_date_computed,
       (SELECT run_ts FROM run) AS create_dt, CAST(NULL AS TIMESTAMP) AS processing_dt, CAST(NULL AS VARCHAR) AS error
FROM discovered
