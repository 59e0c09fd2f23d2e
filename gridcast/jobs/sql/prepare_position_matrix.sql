SELECT qualify_id,
       dense_rank() OVER (ORDER BY driver_id) - 1 AS driver_code,
       dense_rank() OVER (ORDER BY constructor_id) - 1 AS constructor_code,
       dense_rank() OVER (ORDER BY circuit_id) - 1 AS circuit_code,
       is_raining, coalesce(COLUMNS('_avg'), median(COLUMNS('_avg')) OVER (), 0), position
FROM asof_driver_form
WHERE position IS NOT NULL
