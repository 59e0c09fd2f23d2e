SELECT e.qualify_id, e.driver_id, e.circuit_id, e.year, e.best_time,
       avg(p.best_time) AS driver_track_avg_time, min(p.best_time) AS driver_track_best_time,
       count(p.best_time) AS driver_track_appearances
FROM parsed_entries e
LEFT JOIN parsed_entries p ON p.driver_id = e.driver_id AND p.circuit_id = e.circuit_id AND p.year < e.year
WHERE e.best_time IS NOT NULL
GROUP BY ALL
