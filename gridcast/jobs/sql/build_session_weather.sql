WITH totals AS (
    SELECT circuit_id, race_id, session,
           CASE WHEN starts_at IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
                THEN coalesce(prcp, 0) END AS prcp
    FROM session_windows
    JOIN circuits USING (circuit_id)
    LEFT JOIN stream_session_rain USING (race_id, session)
    WHERE race_id IN (SELECT race_id FROM races WHERE year BETWEEN 2000 AND 2025)
)
SELECT circuit_id, race_id,
       max(prcp) FILTER (session = 'race') AS race_prcp,
       max(prcp) FILTER (session = 'quali') AS quali_prcp,
       max(prcp) FILTER (session = 'fp1') AS fp1_prcp,
       max(prcp) FILTER (session = 'fp2') AS fp2_prcp,
       max(prcp) FILTER (session = 'fp3') AS fp3_prcp,
       max(prcp) FILTER (session = 'sprint') AS sprint_prcp
FROM totals
GROUP BY ALL
