WITH debuts AS (
    SELECT constructor_id, min(place) AS debut
    FROM (SELECT constructor_id, row_number() OVER (ORDER BY date NULLS FIRST, race_id, qualify_id) AS place
          FROM clean_qualifying)
    GROUP BY constructor_id
)
SELECT driver_id, constructor_id, count(*) OVER (PARTITION BY driver_id) AS teams,
       teammate_gap_sec, beat_teammate_rate
FROM team_driver_gaps JOIN debuts USING (constructor_id)
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY debut DESC) = 1
