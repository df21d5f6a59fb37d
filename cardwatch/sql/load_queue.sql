SELECT file_name, info_type, file_date_computed,
       row_number() OVER (ORDER BY file_date_computed ASC NULLS LAST, file_name) AS load_order
FROM validated WHERE error IS NULL
