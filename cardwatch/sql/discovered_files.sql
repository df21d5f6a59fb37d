SELECT file_name, info_type, file_date, data_format, size_bytes, modified_at FROM discovered
