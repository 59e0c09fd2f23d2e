SELECT model, row_number() OVER (PARTITION BY model ORDER BY abs(error)) AS error_rank,
       abs(error) AS abs_error, 100 * error_rank / count(*) OVER (PARTITION BY model) AS cumulative_pct
FROM judged_scores
