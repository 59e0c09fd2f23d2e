SELECT qualify_id, circuit_id, race_id, driver_id, constructor_id, year, date, position,
       coalesce(e.q1_time, median(e.q1_time) OVER ()) AS q1_time,
       coalesce(e.q2_time, median(e.q2_time) OVER ()) AS q2_time,
       coalesce(e.q3_time, median(e.q3_time) OVER ()) AS q3_time,
       e.q3_time IS NOT NULL AS q3_set
FROM parsed_entries e
WHERE coalesce(e.q1_time, e.q2_time, e.q3_time) IS NOT NULL
