SELECT table_name, column_name, ordinal::INT AS ordinal,
       CASE kind WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(kind) END AS data_type,
       count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (is_marker) AS marker_count
FROM table_cells
WHERE table_name IN ('qualifying', 'races', 'race_weather', 'drivers', 'constructors')
GROUP BY ALL
