-- Each driver's history with one circuit left out, or with none where circuit_id is null.
WITH subjects AS (
    SELECT driver_id, circuit_id FROM clean_qualifying
    UNION
    SELECT driver_id, NULL FROM clean_qualifying
), elsewhere AS (
    SELECT s.driver_id, s.circuit_id, position, q3_set,
           row_number() OVER (PARTITION BY s.driver_id, s.circuit_id
                              ORDER BY date DESC NULLS LAST, race_id DESC, qualify_id DESC) AS age
    FROM subjects s JOIN clean_qualifying e
      ON e.driver_id = s.driver_id AND coalesce(e.circuit_id <> s.circuit_id, true)
), described AS (
    SELECT driver_id, circuit_id, count(*) AS total_races,
           avg(position) AS general_avg_position, min(position) AS general_best_position,
           avg(position) FILTER (age <= 5) AS recent_form_position,
           CASE WHEN count(position) FILTER (age <= 5) > 1
                THEN regr_slope(position, 5 - age) FILTER (age <= 5) ELSE 0 END AS recent_form_trend,
           1 / (1 + stddev_samp(position)) AS consistency_score,
           count(*) FILTER (q3_set) / count(*) AS q3_reach_rate,
           count(*) FILTER (position <= 5) / count(*) AS top_five_rate,
           count(*) FILTER (position = 1) / count(*) AS pole_rate
    FROM elsewhere
    GROUP BY driver_id, circuit_id
    HAVING count(*) >= 5
)
SELECT s.*, total_races IS NOT NULL AS has_general_history, d.* EXCLUDE (driver_id, circuit_id)
FROM subjects s
LEFT JOIN described d ON d.driver_id = s.driver_id AND d.circuit_id IS NOT DISTINCT FROM s.circuit_id
