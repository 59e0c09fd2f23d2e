SELECT qualify_id,
       coalesce((COLUMNS(* EXCLUDE (qualify_id, q1_time)) - avg(COLUMNS(* EXCLUDE (qualify_id, q1_time))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (qualify_id, q1_time))) OVER (), 0), 0),
       q1_time
FROM lap_time_numbers
