WITH measured AS (
    SELECT model, count(*) AS n_scores,
           CASE WHEN min(actual) < max(actual) THEN 1 - avg(error * error) / var_pop(actual) END AS r2,
           avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
           avg(100 * abs(error / nullif(actual, 0))) AS mape
    FROM judged_scores
    GROUP BY model
)
SELECT *, row_number() OVER (ORDER BY r2 DESC NULLS LAST, model)::INT AS r2_rank,
       row_number() OVER (ORDER BY mae, model) = 1 AS is_best,
       row_number() OVER (ORDER BY mae DESC, model) = 1 AS is_worst,
       100 * (max(mae) OVER () - mae) / nullif(max(mae) OVER (), 0) AS improvement_pct,
       coalesce(r2 >= 0.9, false) AS target_met
FROM measured
