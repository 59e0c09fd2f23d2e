WITH numbered AS (
    SELECT file_id, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM delivered_files
    WHERE len(missing) = 0
), cut AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS fields
    FROM numbered
    WHERE line_no > 1 AND line <> ''
), picked AS (
    SELECT file_id, line_no,
           array_to_string(fields, ',') = line AND len(fields) = len(header) AS well_formed,
           ['qualifyId', 'raceId', 'driverId', 'constructorId', 'number', 'position', 'q1', 'q2', 'q3']
               .list_transform(lambda name: fields[list_position(header, name)])
               .list_transform(lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
               .list_transform(lambda f: nullif(nullif(f, ''), '\N')) AS v
    FROM cut
), judged AS (
    SELECT *, list_transform(v, lambda f:
               CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS BIGINT) END) AS n,
           well_formed AND list_count(n[1:4]) = 4
               AND (v[5] IS NULL OR try_cast(n[5] AS INT) IS NOT NULL)
               AND (v[6] IS NULL OR try_cast(n[6] AS INT) IS NOT NULL) AS accepted
    FROM picked
), kept AS (
    SELECT file_id, line_no, accepted, if(accepted, n, NULL) AS n, if(accepted, v, NULL) AS v FROM judged
)
SELECT file_id, line_no::INT AS line_no, accepted,
       n[1] AS qualify_id, n[2] AS race_id, n[3] AS driver_id, n[4] AS constructor_id,
       n[5]::INT AS number, n[6]::INT AS position, v[7] AS q1, v[8] AS q2, v[9] AS q3
FROM kept
