SELECT file_name, CASE WHEN error IS NOT NULL THEN error ELSE 'unreadable' END AS error
FROM validated WHERE error IS NOT NULL OR size_bytes = 0
ORDER BY file_name
