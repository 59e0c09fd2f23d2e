WITH ids AS (
    SELECT qualify_id, seq, is_test, unnest([1, 2, 3]) AS kind, unnest([driver_id, constructor_id, circuit_id]) AS id
    FROM chronological_split JOIN merge_position_dataset USING (qualify_id)
), codes AS (
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS code, min(seq) AS first_seq
    FROM ids
    WHERE NOT is_test
    GROUP BY kind, id
), coded AS (
    SELECT qualify_id, is_test, i.kind, own.code IS NULL AS unseen, coalesce(own.code, fallback.code) AS code
    FROM ids i
    LEFT JOIN codes own USING (kind, id)
    LEFT JOIN codes fallback ON fallback.kind = i.kind AND fallback.first_seq = 1
)
SELECT qualify_id, is_test, max(code) FILTER (kind = 1) AS driver_code,
       max(code) FILTER (kind = 2) AS constructor_code, max(code) FILTER (kind = 3) AS circuit_code,
       count(*) FILTER (unseen)::INT AS unseen_ids
FROM coded
GROUP BY ALL
