-- Every lap text in the tables, with its strict and its lenient reading in seconds.
WITH texts AS (
    SELECT unnest([q1, q2, q3]) AS text FROM qualifying
    UNION
    SELECT time FROM lap_times
), pieces AS (
    SELECT text,
           list_transform(string_split(text, ':'),
               lambda p: regexp_replace(p, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS piece
    FROM texts
), numbers AS (
    SELECT text, piece,
           list_transform(piece, lambda p:
               CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN try_cast(p AS DOUBLE) END) AS n
    FROM pieces
), readings AS (
    SELECT text,
           CASE len(n) WHEN 1 THEN n[1] WHEN 2 THEN n[1] * 60 + n[2] END AS exacting,
           CASE WHEN len(n) = 1 THEN n[1]
                WHEN regexp_full_match(piece[1], '[+-]?[0-9]+') THEN n[1] * 60 + n[2] END AS lenient
    FROM numbers
)
SELECT text,
       CASE WHEN isfinite(exacting) THEN exacting END AS seconds,
       CASE WHEN isfinite(lenient) THEN lenient END AS lenient_seconds
FROM readings
