SELECT file_name, create_dt, file_date_computed,
       CASE WHEN processing_dt IS NULL AND error IS NULL THEN (SELECT run_ts FROM run) ELSE processing_dt END AS processing_dt,
       CASE WHEN processing_dt IS NULL AND error IS NULL THEN 'interrupted' ELSE error END AS error
FROM file_log WHERE file_name LIKE '%01052024%'
UNION ALL
SELECT file_name, (SELECT run_ts FROM run), file_date_computed, (SELECT run_ts FROM run),
       CASE WHEN error IS NOT NULL THEN error WHEN size_bytes = 0 THEN 'unreadable' END
FROM validated WHERE file_name LIKE '%01052024%'
