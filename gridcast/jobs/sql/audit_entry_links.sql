WITH broken AS (
    SELECT 'races' AS table_name, race_id AS missing_id FROM qualifying ANTI JOIN races USING (race_id)
    UNION ALL
    SELECT 'race_weather', race_id FROM qualifying ANTI JOIN race_weather USING (race_id)
    UNION ALL
    SELECT 'circuits', circuit_id
    FROM qualifying JOIN races USING (race_id) ANTI JOIN circuits USING (circuit_id)
    UNION ALL
    SELECT 'drivers', driver_id FROM qualifying ANTI JOIN drivers USING (driver_id)
    UNION ALL
    SELECT 'constructors', constructor_id FROM qualifying ANTI JOIN constructors USING (constructor_id)
)
SELECT table_name, missing_id, count(*) AS entries FROM broken GROUP BY ALL
