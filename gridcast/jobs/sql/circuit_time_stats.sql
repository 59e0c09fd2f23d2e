SELECT circuit_id, count(*) AS entries,
       avg(q1_time) AS avg_q1_time, avg(q2_time) AS avg_q2_time, avg(q3_time) AS avg_q3_time,
       stddev_samp(q1_time) AS q1_std, stddev_samp(q2_time) AS q2_std, stddev_samp(q3_time) AS q3_std
FROM clean_qualifying
WHERE circuit_id IS NOT NULL
GROUP BY circuit_id
