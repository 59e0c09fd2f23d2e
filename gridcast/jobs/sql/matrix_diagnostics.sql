SELECT column_name, column_name = 'q1_time' AS is_target, count(*) AS n_rows,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       median(value) AS median_value, stddev_pop(value) AS std_value,
       min_value = max_value AS is_constant, std_value > 10 AS is_wide
FROM lap_time_numbers UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (qualify_id))))
GROUP BY column_name
