WITH own AS (
    SELECT * FROM clean_qualifying
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id) = 1
)
SELECT o.race_id, o.driver_id, o.constructor_id, t.driver_id AS teammate_id,
       t.driver_id IS NOT NULL AS has_teammate_data,
       o.position - t.position AS teammate_gap,
       CASE WHEN has_teammate_data THEN coalesce(teammate_gap < 0, false) END AS beats_teammate
FROM own o LEFT JOIN clean_qualifying t
  ON t.race_id = o.race_id AND t.constructor_id = o.constructor_id AND t.driver_id <> o.driver_id
QUALIFY row_number() OVER (PARTITION BY o.qualify_id ORDER BY t.qualify_id) = 1
