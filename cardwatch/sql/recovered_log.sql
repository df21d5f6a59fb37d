SELECT id, file_name, info_type, data_format, file_date, file_date_computed, create_dt,
       CASE WHEN processing_dt IS NULL AND error IS NULL THEN (SELECT run_ts FROM run) ELSE processing_dt END AS processing_dt,
       CASE WHEN processing_dt IS NULL AND error IS NULL THEN 'interrupted' ELSE error END AS error
FROM file_log
