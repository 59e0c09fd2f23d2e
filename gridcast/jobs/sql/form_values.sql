-- The five form features and the position of every entry, one per row.
SELECT qualify_id,
       unnest(['driver_avg_position', 'driver_circuit_avg', 'driver_wet_avg', 'driver_dry_avg',
               'driver_recent_avg', 'position']) AS feature,
       unnest([driver_avg_position, driver_circuit_avg, driver_wet_avg, driver_dry_avg,
               driver_recent_avg, position]) AS x
FROM asof_driver_form
