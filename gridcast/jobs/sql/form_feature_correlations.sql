SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_pairs,
       nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM form_values a JOIN form_values b USING (qualify_id)
GROUP BY ALL
