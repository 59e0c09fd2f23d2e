SELECT qualify_id, race_id, driver_id, constructor_id, circuit_id, year, date, position,
       race_prcp, quali_prcp, coalesce(race_prcp > 0, false)::INT AS is_raining
FROM qualifying JOIN races USING (race_id) JOIN first_reports USING (race_id)
WHERE year >= 2000
