-- The base counts of every text, and what is left of it without its host's frequent lines.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_documents
    FROM documents
), numbered_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), word_windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS phrase
    FROM numbered_words
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated_windows AS (
    SELECT doc_id, place FROM word_windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeated_windows)
    GROUP BY doc_id
), lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                                  '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS normal
    FROM (SELECT doc_id, source, host_documents, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE normal != ''
), judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal)
              > greatest(3, least(0.01 * host_documents, 5)) AS frequent
    FROM lines
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (frequent) AS n_removed_lines,
           bool_or(frequent) AND sum(if(frequent, 0, length(normal)))
               < greatest(40, 0.3 * sum(length(normal))) AS depleted
    FROM judged_lines
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(r.n_repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * coalesce(r.n_repeat_words, 0) > 30 * n_words AS base_failed,
       NOT base_failed AND NOT coalesce(depleted, false) AS kept,
       coalesce(n_removed_lines, 0) AS n_removed_lines
FROM texts LEFT JOIN repeats r USING (doc_id) LEFT JOIN line_totals USING (doc_id)
