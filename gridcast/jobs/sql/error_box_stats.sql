WITH quartiles AS (
    SELECT model, quantile_cont(error, 0.25) AS p25, quantile_cont(error, 0.5) AS p50,
           quantile_cont(error, 0.75) AS p75, 1.5 * (p75 - p25) AS reach
    FROM judged_scores
    GROUP BY model
)
SELECT model, count(*) AS n_scores,
       least(p25, min(error) FILTER (error >= p25 - reach)) AS whisker_low, p25, p50, p75,
       greatest(p75, max(error) FILTER (error <= p75 + reach)) AS whisker_high,
       count(*) FILTER (error NOT BETWEEN p25 - reach AND p75 + reach) AS n_outliers
FROM judged_scores JOIN quartiles USING (model)
GROUP BY model, p25, p50, p75
