WITH laps AS (
    SELECT race_id, driver_id, lap, position, seconds AS time_seconds,
           CASE WHEN seconds BETWEEN 0 AND 1e9 THEN round(seconds * 1000)::BIGINT END AS ms
    FROM lap_times LEFT JOIN lap_texts ON text = time
)
SELECT * EXCLUDE (ms), printf('%d:%02d.%03d', ms // 60000, ms // 1000 % 60, ms % 1000) AS time_text
FROM laps
