SELECT * FROM input_estimates SEMI JOIN current_drivers USING (driver_id)
