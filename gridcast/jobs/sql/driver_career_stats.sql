SELECT driver_id, count(*) AS total_races,
       avg(q1_time) AS avg_q1_time, avg(q2_time) AS avg_q2_time, avg(q3_time) AS avg_q3_time,
       stddev_samp(q1_time) AS performance_variation, avg(position) AS avg_position
FROM clean_qualifying
GROUP BY driver_id
