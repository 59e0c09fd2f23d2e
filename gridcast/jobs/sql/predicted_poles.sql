SELECT DISTINCT session_id, model, driver_id, driver_name, predicted AS pole_time, time_text
FROM predicted_timing_sheet JOIN prediction_log USING (session_id, model, driver_id)
WHERE predicted_position = 1
