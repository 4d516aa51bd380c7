SELECT * EXCLUDE (file_path, file_date) FROM {{apartment_file_rows}} WHERE file_date = '2020-09-29'
