-- The drivers of the latest race that has entries.
SELECT driver_id, row_number() OVER (ORDER BY driver_id)::INT AS slot
FROM qualifying
WHERE race_id = (
    SELECT race_id FROM races JOIN qualifying USING (race_id) ORDER BY date DESC, race_id DESC LIMIT 1
)
GROUP BY driver_id
