WITH others AS (
    SELECT s.constructor_id, s.driver_id, count(t.qualify_id) AS other_entries,
           avg(t.q1_time) AS other_time, avg(t.position) AS other_position
    FROM (SELECT DISTINCT constructor_id, driver_id FROM clean_qualifying) s
    LEFT JOIN clean_qualifying t ON t.constructor_id = s.constructor_id AND t.driver_id <> s.driver_id
    GROUP BY ALL
)
SELECT constructor_id, driver_id, count(*) AS entries, other_entries,
       if(other_entries = 0, 0.5, abs(avg(q1_time) - other_time)) AS teammate_gap_sec,
       if(other_entries = 0, 0.5, count(*) FILTER (position < other_position) / count(*)) AS beat_teammate_rate
FROM clean_qualifying JOIN others USING (constructor_id, driver_id)
GROUP BY constructor_id, driver_id, other_entries, other_time, other_position
