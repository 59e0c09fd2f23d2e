WITH raw AS (
    SELECT request_id, slot, c.circuit_id, c.driver_id, q2_time, q3_time,
           w.* EXCLUDE (request_id),
           h.driver_id IS NOT NULL AS has_circuit_history, h.* EXCLUDE (driver_id, circuit_id),
           g.* EXCLUDE (driver_id, circuit_id),
           h.driver_id IS NOT NULL AS has_comparison_data, f.* EXCLUDE (driver_id, circuit_id),
           false AS has_teammate_data, teammate_gap_sec AS teammate_gap, beat_teammate_rate AS beats_teammate,
           circuit_length, circuit_type, altitude
    FROM request_candidates c
    JOIN request_weather_flags w USING (request_id)
    JOIN input_estimates USING (driver_id, circuit_id)
    JOIN circuit_features USING (circuit_id)
    LEFT JOIN driver_circuit_history h USING (driver_id, circuit_id)
    LEFT JOIN driver_vs_field_by_circuit f USING (driver_id, circuit_id)
    LEFT JOIN histories_without_circuit g
      ON g.driver_id = c.driver_id AND g.circuit_id IS NOT DISTINCT FROM h.circuit_id
)
SELECT request_id, slot, circuit_id, driver_id,
       coalesce(COLUMNS(* EXCLUDE (request_id, slot, circuit_id, driver_id, circuit_type, altitude))::DOUBLE, 0),
       coalesce(circuit_type, 'unknown') AS circuit_type, coalesce(altitude::DOUBLE, 0) AS altitude
FROM raw
