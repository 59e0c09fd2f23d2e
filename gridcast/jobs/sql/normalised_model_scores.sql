SELECT model,
       array_to_string(list_transform(string_split(replace(model, '_', ' '), ' '),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' ') AS label,
       r2 / nullif(max(r2) OVER (), 0) AS r2_score,
       1 - mae / nullif(max(mae) OVER (), 0) AS mae_score,
       1 - rmse / nullif(max(rmse) OVER (), 0) AS rmse_score
FROM model_error_report
