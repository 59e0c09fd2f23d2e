SELECT model, scored_at::DATE AS score_date, count(*) AS n_scores, avg(error) AS mean_error,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, max(abs(error)) AS max_abs_error
FROM judged_scores
GROUP BY ALL
