WITH own AS (
    SELECT driver_id, avg(position) AS m, count(*) AS n FROM clean_qualifying GROUP BY driver_id
), race_means AS (
    SELECT avg(position) AS race_mean FROM clean_qualifying GROUP BY race_id
)
SELECT driver_id, m - (SELECT avg(race_mean) FROM race_means) AS position_vs_field,
       100 * (SELECT count(*) FROM clean_qualifying WHERE position < m)
           / (SELECT count(*) FROM clean_qualifying) AS percentile_rank,
       (SELECT count(*) FROM clean_qualifying e WHERE e.driver_id = o.driver_id AND position < m)
           / n AS outperformance_rate
FROM own o
