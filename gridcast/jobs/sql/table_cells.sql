-- Every cell of the profiled tables, as text.
WITH records AS (
    SELECT 'circuits' AS table_name, [UNPACK(alias(COLUMNS(*)))] AS names,
           [UNPACK(typeof(COLUMNS(*)))] AS kinds, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM circuits
    UNION ALL
    SELECT 'constructors', [UNPACK(alias(COLUMNS(*)))],
           [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM constructors
    UNION ALL
    SELECT 'drivers', [UNPACK(alias(COLUMNS(*)))],
           [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM drivers
    UNION ALL
    SELECT 'lap_times', [UNPACK(alias(COLUMNS(*)))],
           [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM lap_times
    UNION ALL
    SELECT 'qualifying', [UNPACK(alias(COLUMNS(*)))],
           [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM qualifying
    UNION ALL
    SELECT 'races', [UNPACK(alias(COLUMNS(*)))],
           [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM races
    UNION ALL
    SELECT 'race_weather', [UNPACK(alias(COLUMNS(*)))],
           [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::VARCHAR)] FROM race_weather
), cells AS (
    SELECT table_name, generate_subscripts(names, 1) AS ordinal, unnest(names) AS column_name,
           unnest(kinds) AS kind, unnest(texts) AS cell
    FROM records
)
SELECT *, regexp_full_match(lower(cell), '[[:space:]]*(\\n|nan|none)?[[:space:]]*') AS is_marker
FROM cells
