WITH pasts AS (
    SELECT e.qualify_id, p.position AS earlier, p.is_raining = 1 AS wet, p.circuit_id = e.circuit_id AS here,
           row_number() OVER (PARTITION BY e.qualify_id
                              ORDER BY p.date DESC, p.race_id DESC, p.qualify_id DESC) AS age
    FROM merge_position_dataset e
    JOIN merge_position_dataset p ON p.driver_id = e.driver_id AND p.date < e.date
)
SELECT qualify_id, race_id, driver_id, constructor_id, circuit_id, date, position, is_raining,
       avg(earlier) AS driver_avg_position,
       avg(earlier) FILTER (here) AS driver_circuit_avg,
       avg(earlier) FILTER (wet) AS driver_wet_avg,
       avg(earlier) FILTER (NOT wet) AS driver_dry_avg,
       avg(earlier) FILTER (age <= 5) AS driver_recent_avg
FROM merge_position_dataset LEFT JOIN pasts USING (qualify_id)
GROUP BY ALL
