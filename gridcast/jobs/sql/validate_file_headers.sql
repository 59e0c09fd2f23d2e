SELECT file_id, file_name,
       CASE WHEN coalesce(content, '') = '' THEN 'empty'
            WHEN len(missing) > 0 THEN 'rejected' ELSE 'ok' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       len(list_filter(lines[2:], lambda line: line <> '')) AS data_lines
FROM delivered_files
