SELECT file_name, info_type, file_date_computed, error FROM validated
