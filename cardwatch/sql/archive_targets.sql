SELECT file_name,
       CASE WHEN error IS NULL AND size_bytes <> 0 THEN 'archive/' || file_name || '.backup'
            ELSE 'archive/error/' || file_name || '.backup' END AS target
FROM validated
