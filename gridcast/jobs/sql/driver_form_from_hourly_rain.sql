WITH race_weather AS (
    SELECT race_id AS report_id, race_id, COLUMNS('_prcp')::VARCHAR FROM build_session_weather
)
SELECT * FROM {asof_driver_form}
