SELECT file_path, column_no, header_name, key, column_name FROM {{header_names}}
