-- Extension and support flag per landing file.
SELECT file_id, file_name, lower(regexp_extract(file_name, '(\.[^.]*)$', 1)) AS extension,
       lower(regexp_extract(file_name, '(\.[^.]*)$', 1)) IN ('.csv', '.json') AS supported
FROM landing_files
