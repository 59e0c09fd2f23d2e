WITH numbered AS (
    SELECT qualify_id, date, row_number() OVER (ORDER BY date, race_id, qualify_id) AS seq,
           seq > 4 * count(*) OVER () // 5 AS is_test
    FROM merge_position_dataset
)
SELECT *, CASE WHEN NOT is_test THEN ntile(5) OVER (PARTITION BY is_test ORDER BY seq) - 1 END::INT AS fold
FROM numbered
