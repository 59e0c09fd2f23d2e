SELECT qualify_id, circuit_id, race_id, driver_id, constructor_id, year, date, number, position, q1, q2, q3
FROM qualifying LEFT JOIN races USING (race_id)
