SELECT file_path, column_no, column_name FROM {{file_columns}} WHERE alignment = 'by_position'
