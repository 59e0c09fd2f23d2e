WITH pair_rows AS (
    SELECT driver_id, circuit_id, coalesce(COLUMNS(* EXCLUDE (driver_id, circuit_id))::DOUBLE, 0)
    FROM (
        SELECT circuit_avg_q2_time AS q2_time, circuit_avg_q3_time AS q3_time, *
        FROM driver_circuit_history
        JOIN histories_without_circuit USING (driver_id, circuit_id)
        JOIN driver_vs_field_by_circuit USING (driver_id, circuit_id)
    )
), overall AS (
    SELECT * EXCLUDE (circuit_id)
    FROM (SELECT driver_id FROM drivers UNION SELECT driver_id FROM qualifying)
    LEFT JOIN (SELECT * FROM histories_without_circuit WHERE circuit_id IS NULL) USING (driver_id)
), driver_rows AS (
    SELECT o.*, forename || ' ' || surname AS name, slot IS NOT NULL AS is_current,
           coalesce(teammate_gap_sec, 0.5) AS teammate_gap,
           coalesce(beat_teammate_rate, 0.5) AS beats_teammate
    FROM (SELECT driver_id, coalesce(COLUMNS(* EXCLUDE (driver_id))::DOUBLE, 0) FROM overall) o
    LEFT JOIN drivers USING (driver_id)
    LEFT JOIN current_drivers USING (driver_id)
    LEFT JOIN driver_teammate_profile USING (driver_id)
), circuit_rows AS (
    SELECT circuit_id, circuit_ref AS name,
           CASE WHEN entries > 0 THEN coalesce(avg_q2_time, 0) ELSE 85.0 END AS q2_time,
           CASE WHEN entries > 0 THEN coalesce(avg_q3_time, 0) ELSE 84.5 END AS q3_time,
           coalesce(circuit_length, 0) AS circuit_length,
           coalesce(circuit_type, 'unknown') AS circuit_type,
           coalesce(altitude::DOUBLE, 0) AS altitude
    FROM circuits JOIN circuit_features USING (circuit_id) LEFT JOIN circuit_time_stats USING (circuit_id)
)
SELECT coalesce(driver_id::TEXT, '*') || '/' || coalesce(circuit_id::TEXT, '*') AS lookup_key,
       driver_id, circuit_id, name, is_current, * EXCLUDE (driver_id, circuit_id, name, is_current)
FROM (FROM pair_rows UNION ALL BY NAME FROM driver_rows UNION ALL BY NAME FROM circuit_rows)
