-- The six edges of the fifths of all actual times, and of the best model's predictions.
WITH sorted AS (
    SELECT 'actual' AS of_column, list(actual ORDER BY actual) AS v FROM judged_scores
    UNION ALL
    SELECT 'predicted', list(predicted ORDER BY predicted)
    FROM judged_scores JOIN model_error_report USING (model)
    WHERE is_best
)
SELECT of_column,
       range(6).list_transform(lambda k: k * (len(v) - 1) / 5).list_transform(lambda r:
           v[floor(r)::INT + 1] + (v[ceil(r)::INT + 1] - v[floor(r)::INT + 1]) * (r - floor(r))) AS edges
FROM sorted
