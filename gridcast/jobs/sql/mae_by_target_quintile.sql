WITH placed AS (
    SELECT model, error, edges, unnest(range(5))::INT AS bin,
           len(list_filter(edges[2:5], lambda edge: edge <= actual)) AS own_bin
    FROM judged_scores JOIN quintile_edges ON of_column = 'actual'
)
SELECT model, bin, edges[bin + 1] AS bin_low, edges[bin + 2] AS bin_high,
       count(*) FILTER (own_bin = bin) AS n_scores,
       coalesce(avg(abs(error)) FILTER (own_bin = bin), 0) AS mae
FROM placed
GROUP BY model, bin, edges
