-- Control totals of the core tables once \N and empty text count as null.
WITH names AS (
    SELECT unnest(['circuits', 'drivers', 'lap_times', 'qualifying', 'races', 'race_weather',
                   'results']) AS table_name
)
SELECT table_name,
       table_name <> 'results' AS found,
       count(*) FILTER (ordinal = 1) AS row_count,
       count(ordinal) FILTER (cell IS NULL OR cell IN ('', '\N')) AS null_cells,
       coalesce(sum(length(cell)) FILTER (kind = 'VARCHAR' AND cell <> '\N'), 0)::BIGINT AS text_chars
FROM names LEFT JOIN table_cells USING (table_name)
GROUP BY table_name
