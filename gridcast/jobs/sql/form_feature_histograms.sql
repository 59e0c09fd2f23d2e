WITH bins AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
           unnest(range(30))::INT AS bin
    FROM form_values
    WHERE x IS NOT NULL
    GROUP BY feature
)
SELECT feature, bin, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
       count(x) FILTER (least(29, floor((x - lo) * 30 / (hi - lo))) = bin) AS n_values
FROM bins JOIN form_values USING (feature)
GROUP BY feature, bin, lo, hi
