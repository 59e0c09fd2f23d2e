-- The estimates for every requested pair, and for every current driver at every circuit.
WITH pairs AS (
    SELECT driver_id, circuit_id FROM request_candidates
    UNION
    SELECT unnest((SELECT list(driver_id) FROM current_drivers)), circuit_id FROM circuits
)
SELECT driver_id, circuit_id,
       CASE WHEN circuit_races_count > 0 THEN 'driver' WHEN entries > 0 THEN 'circuit' ELSE 'default' END AS source,
       CASE source WHEN 'driver' THEN circuit_avg_q2_time WHEN 'circuit' THEN avg_q2_time ELSE 85.0 END AS q2_time,
       CASE source WHEN 'driver' THEN circuit_avg_q3_time WHEN 'circuit' THEN avg_q3_time ELSE 84.5 END AS q3_time,
       coalesce(p.teammate_gap_sec, 0.5) AS teammate_gap_sec,
       coalesce(p.beat_teammate_rate, 0.5) AS beat_teammate_rate
FROM pairs
LEFT JOIN driver_circuit_history USING (driver_id, circuit_id)
LEFT JOIN circuit_time_stats USING (circuit_id)
LEFT JOIN driver_teammate_profile p USING (driver_id)
