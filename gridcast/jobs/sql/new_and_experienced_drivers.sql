SELECT driver_id, forename, surname,
       if(bool_or(split = 'train'), 'experienced', 'new') AS status,
       count(*) FILTER (split = 'train') AS training_entries,
       count(*) FILTER (split = 'predict') AS prediction_entries
FROM build_best_time_dataset
GROUP BY driver_id, forename, surname
HAVING prediction_entries > 0
