WITH sheets AS (
    SELECT *, row_number() OVER (sheet ORDER BY predicted, driver_id)::INT AS predicted_position,
           predicted - min(predicted) OVER sheet AS gap,
           round(predicted * 1000)::BIGINT AS ms, round(gap * 1000)::BIGINT AS gap_ms
    FROM (SELECT DISTINCT * FROM prediction_log WHERE predicted BETWEEN 0 AND 1e9)
    WINDOW sheet AS (PARTITION BY session_id, model)
)
SELECT session_id, model, driver_id, forename || ' ' || surname AS driver_name, predicted_position,
       printf('%d:%02d.%03d', ms // 60000, ms // 1000 % 60, ms % 1000) AS time_text, gap,
       if(gap = 0, '---', printf('+%d.%03ds', gap_ms // 1000, gap_ms % 1000)) AS gap_text,
       if(gap < 1, gap_ms || 'ms', printf('%d.%03ds', gap_ms // 1000, gap_ms % 1000)) AS delta_text
FROM sheets LEFT JOIN drivers USING (driver_id)
