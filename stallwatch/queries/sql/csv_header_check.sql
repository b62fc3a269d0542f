SELECT file_id, status, coalesce(array_to_string(names, ','), '') AS column_names,
       coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM file_headers
