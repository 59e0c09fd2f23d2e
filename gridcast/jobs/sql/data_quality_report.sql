WITH sizes AS (
    SELECT table_name, 'ok' AS status,
           count(*) FILTER (ordinal = 1) AS row_count,
           max(ordinal)::INT AS column_count,
           count(*) FILTER (cell IS NULL OR is_marker) AS missing_cells,
           100.0::DOUBLE * missing_cells / count(*) AS missing_pct
    FROM table_cells
    WHERE table_name <> 'constructors'
    GROUP BY table_name
), checks AS (
    SELECT 'qualifying' AS table_name,
           count(DISTINCT driver_id) AS unique_drivers,
           count(DISTINCT circuit_id) AS unique_circuits,
           count(DISTINCT race_id) AS unique_races,
           count(*) - count(q1_time) AS q1_missing,
           avg(q1_time) AS avg_q1_time
    FROM parsed_entries
)
SELECT * FROM sizes LEFT JOIN checks USING (table_name)
