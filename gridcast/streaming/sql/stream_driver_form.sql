WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY date DESC, race_id DESC, qualify_id DESC) AS age
    FROM clean_qualifying
    WHERE date IS NOT NULL
)
SELECT driver_id, count(*) AS total_races, max(date) AS last_date,
       avg(position) AS avg_position, min(position) AS best_position,
       count(*) FILTER (position = 1) AS poles, avg(position) FILTER (age <= 5) AS recent_form_position
FROM aged
GROUP BY driver_id
