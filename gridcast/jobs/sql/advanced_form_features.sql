WITH raw AS (
    SELECT *, lag(position) OVER career AS previous,
           avg(position) OVER (career ROWS 2 PRECEDING) AS rolling,
           driver_avg_position * coalesce(avg(position) OVER (PARTITION BY constructor_id),
                                          driver_avg_position) AS interaction
    FROM asof_driver_form
    WINDOW career AS (PARTITION BY driver_id ORDER BY date, race_id, qualify_id)
), filled AS (
    SELECT qualify_id, driver_id, position, previous,
           coalesce(rolling, avg(position) OVER ()) AS rolling,
           coalesce(COLUMNS('_avg|interaction'), avg(COLUMNS('_avg|interaction')) OVER ())
    FROM raw
)
SELECT qualify_id, f.driver_id, f.position,
       driver_avg_position, driver_circuit_avg, driver_wet_avg, driver_dry_avg, driver_recent_avg,
       coalesce(f.position::DOUBLE - previous, 0) AS driver_performance_trend,
       interaction AS driver_constructor_interaction,
       0.6 * driver_recent_avg + 0.4 * rolling AS weighted_recent_performance,
       driver_wet_avg / nullif(driver_dry_avg + 1, 0) AS wet_dry_performance_ratio,
       coalesce(list_var_samp([q1_time, q2_time, q3_time]), 0) AS qualifying_time_variance
FROM filled f JOIN parsed_entries USING (qualify_id)
