WITH ordered AS (
    SELECT *, row_number() OVER (pair ORDER BY date, race_id, qualify_id) AS place, count(*) OVER pair AS n
    FROM clean_qualifying
    WHERE circuit_id IS NOT NULL
    WINDOW pair AS (PARTITION BY driver_id, circuit_id)
)
SELECT driver_id, circuit_id, count(*) AS circuit_races_count,
       avg(position) AS circuit_avg_position, min(position) AS circuit_best_position,
       avg(q1_time) AS circuit_avg_q1_time, avg(q2_time) AS circuit_avg_q2_time,
       avg(q3_time) AS circuit_avg_q3_time,
       avg(position) FILTER (place > n - 5) AS circuit_recent_form,
       CASE WHEN count(position) > 1 THEN regr_slope(position, place) ELSE 0 END AS circuit_improvement_trend
FROM ordered
GROUP BY driver_id, circuit_id
