SELECT scope, count(qualify_id) AS entries, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT race_id) AS n_races, count(DISTINCT circuit_id) AS n_circuits,
       count(DISTINCT driver_id) AS n_drivers,
       nullif(corr(best_time, position), 'NaN'::DOUBLE) AS time_position_corr
FROM (SELECT unnest(['all', 'timed', 'train', 'predict']) AS scope)
LEFT JOIN parsed_entries ON scope = 'all' OR best_time IS NOT NULL
    AND (scope = 'timed' OR scope = 'train' AND year <= 2024 OR scope = 'predict' AND year = 2025)
GROUP BY scope
