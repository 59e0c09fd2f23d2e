-- The logged predictions that can be judged, each once.
SELECT DISTINCT *, actual - predicted AS error
FROM prediction_log
WHERE isfinite(actual) AND isfinite(predicted)
