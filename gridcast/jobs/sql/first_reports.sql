-- The first weather report of each race, with its amounts as numbers.
SELECT race_id,
       (SELECT amount FROM rain_texts WHERE text = w.race_prcp) AS race_prcp,
       (SELECT amount FROM rain_texts WHERE text = w.quali_prcp) AS quali_prcp,
       (SELECT amount FROM rain_texts WHERE text = w.fp1_prcp) AS fp1_prcp,
       (SELECT amount FROM rain_texts WHERE text = w.fp2_prcp) AS fp2_prcp,
       (SELECT amount FROM rain_texts WHERE text = w.fp3_prcp) AS fp3_prcp,
       (SELECT amount FROM rain_texts WHERE text = w.sprint_prcp) AS sprint_prcp
FROM race_weather w
WHERE report_id = (SELECT min(report_id) FROM race_weather o WHERE o.race_id = w.race_id)
