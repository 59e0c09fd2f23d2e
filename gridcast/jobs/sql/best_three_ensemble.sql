SELECT session_id, driver_id, arg_min(actual, r2_rank) AS actual, avg(predicted) AS predicted,
       string_agg(model, ',' ORDER BY r2_rank) AS members
FROM judged_scores JOIN model_error_report USING (model)
WHERE r2_rank <= 3
GROUP BY session_id, driver_id
HAVING count(*) = (SELECT least(3, count(*)) FROM model_error_report)
