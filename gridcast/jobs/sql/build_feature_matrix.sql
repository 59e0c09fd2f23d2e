WITH rain AS (
    SELECT race_id, coalesce(COLUMNS('_binary|is_raining'), 0)
    FROM (SELECT DISTINCT race_id FROM qualifying) LEFT JOIN race_rain_flags USING (race_id)
)
SELECT qualify_id, e.race_id, e.driver_id, e.circuit_id, e.constructor_id, year, position,
       q1_time, q2_time, q3_time, w.* EXCLUDE (race_id),
       e.circuit_id IS NOT NULL AS has_circuit_history, h.* EXCLUDE (driver_id, circuit_id),
       g.* EXCLUDE (driver_id, circuit_id),
       e.circuit_id IS NOT NULL AS has_comparison_data, f.* EXCLUDE (driver_id, circuit_id),
       has_teammate_data, teammate_gap, beats_teammate,
       if(e.circuit_id IS NULL, 5000, circuit_length) AS circuit_length,
       if(e.circuit_id IS NULL, 'unknown', circuit_type) AS circuit_type, altitude
FROM clean_qualifying e
JOIN rain w USING (race_id)
JOIN teammate_comparison USING (race_id, driver_id)
LEFT JOIN circuit_features USING (circuit_id)
LEFT JOIN driver_circuit_history h USING (driver_id, circuit_id)
LEFT JOIN driver_vs_field_by_circuit f USING (driver_id, circuit_id)
JOIN histories_without_circuit g
  ON g.driver_id = e.driver_id AND g.circuit_id IS NOT DISTINCT FROM e.circuit_id
