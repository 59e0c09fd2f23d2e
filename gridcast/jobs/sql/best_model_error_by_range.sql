WITH placed AS (
    SELECT model, abs(error) AS x, edges, len(list_filter(edges[2:5], lambda edge: edge <= predicted))::INT AS bin
    FROM judged_scores JOIN model_error_report USING (model) JOIN quintile_edges ON of_column = 'predicted'
    WHERE is_best
), quartiles AS (
    SELECT bin, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, 1.5 * (p75 - p25) AS reach
    FROM placed
    GROUP BY bin
)
SELECT model, bin, edges[bin + 1] AS bin_low, edges[bin + 2] AS bin_high, count(*) AS n_scores,
       least(p25, min(x) FILTER (x >= p25 - reach)) AS whisker_low, p25, p50, p75,
       greatest(p75, max(x) FILTER (x <= p75 + reach)) AS whisker_high
FROM placed JOIN quartiles USING (bin)
GROUP BY model, bin, edges, p25, p50, p75
