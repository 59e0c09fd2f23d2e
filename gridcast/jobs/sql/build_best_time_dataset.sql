SELECT qualify_id, race_id, driver_id, constructor_id, e.circuit_id, e.year, position,
       q1_seconds, q2_seconds, q3_seconds, best_time, r.name AS race_name,
       forename, surname, d.nationality AS driver_nationality,
       c.name AS constructor_name, c.nationality AS constructor_nationality,
       CASE WHEN e.year <= 2024 THEN 'train' WHEN e.year = 2025 THEN 'predict' END AS split
FROM parsed_entries e
LEFT JOIN races r USING (race_id)
LEFT JOIN drivers d USING (driver_id)
LEFT JOIN constructors c USING (constructor_id)
WHERE best_time IS NOT NULL
