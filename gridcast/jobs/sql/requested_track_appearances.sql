SELECT qualify_id, driver_id, circuit_id,
       row_number() OVER (PARTITION BY driver_id, circuit_id ORDER BY year, race_id, qualify_id) AS appearance_no,
       year, best_time, position
FROM parsed_entries SEMI JOIN request_candidates USING (driver_id, circuit_id)
WHERE best_time IS NOT NULL
