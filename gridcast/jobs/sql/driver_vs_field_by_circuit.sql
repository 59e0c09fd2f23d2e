WITH own AS (
    SELECT driver_id, circuit_id, avg(position) AS m FROM clean_qualifying GROUP BY ALL
), levels AS (
    SELECT circuit_id, avg(race_mean) AS field_mean
    FROM (SELECT circuit_id, race_id, avg(position) AS race_mean FROM clean_qualifying GROUP BY ALL)
    GROUP BY circuit_id
)
SELECT o.driver_id, circuit_id, m - field_mean AS position_vs_field,
       100 * count(*) FILTER (position < m) / count(*) AS percentile_rank,
       count(*) FILTER (position < m AND e.driver_id = o.driver_id)
           / count(*) FILTER (e.driver_id = o.driver_id) AS outperformance_rate
FROM own o JOIN levels USING (circuit_id) JOIN clean_qualifying e USING (circuit_id)
GROUP BY o.driver_id, circuit_id, m, field_mean
