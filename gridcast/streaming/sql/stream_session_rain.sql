WITH readings AS (
    SELECT * FROM weather_hourly
    QUALIFY row_number() OVER (PARTITION BY lat, lng, obs_time ORDER BY reading_id DESC) = 1
), totals AS (
    SELECT race_id, session, count(*) AS n_hours, coalesce(sum(prcp) FILTER (isfinite(prcp)), 0) AS prcp
    FROM session_windows
    JOIN circuits c USING (circuit_id)
    JOIN readings r ON r.lat = c.lat AND r.lng = c.lng AND obs_time BETWEEN window_start AND window_end
    WHERE race_id IN (SELECT race_id FROM races WHERE year BETWEEN 2000 AND 2025)
      AND NOT isnan(c.lat) AND NOT isnan(c.lng)
    GROUP BY race_id, session
)
SELECT *, (prcp > 0.01)::INT AS is_wet FROM totals
