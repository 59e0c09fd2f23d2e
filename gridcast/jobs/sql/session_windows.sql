WITH texts AS (
    SELECT race_id, circuit_id,
           unnest(['race', 'quali', 'fp1', 'fp2', 'fp3', 'sprint']) AS session,
           unnest([date::VARCHAR, quali_date, fp1_date, fp2_date, fp3_date, sprint_date]) AS d,
           unnest([time, quali_time, fp1_time, fp2_time, fp3_time, sprint_time]) AS t
    FROM races
), starts AS (
    SELECT *, try_strptime(d || 'T' || t, '%Y-%m-%dT%H:%M:%S') AS parsed,
           CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S') = d || 'T' || t THEN parsed END AS starts_at
    FROM texts
)
SELECT race_id, session, circuit_id, starts_at,
       starts_at + to_hours(greatest(0, hour(starts_at) - 1) - hour(starts_at)) AS window_start,
       starts_at + to_hours(least(23, hour(starts_at) + 3) - hour(starts_at)) AS window_end
FROM starts
