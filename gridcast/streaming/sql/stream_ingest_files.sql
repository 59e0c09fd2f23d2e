SELECT file_id, status,
       count(*) FILTER (accepted) AS accepted_lines, count(*) FILTER (NOT accepted) AS refused_lines
FROM validate_file_headers LEFT JOIN ingest_qualifying_files USING (file_id)
GROUP BY file_id, status
