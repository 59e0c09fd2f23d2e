-- Each delivered file cut into lines, with its header names and the required ones that it lacks.
WITH split AS (
    SELECT *, string_split(replace(coalesce(content, ''), chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM qualifying_files
), named AS (
    SELECT *, list_transform(string_split(lines[1], ','),
                  lambda name: CASE WHEN name LIKE '"%"' THEN name[2:-2] ELSE name END) AS header
    FROM split
)
SELECT *, list_filter(
    ['qualifyId', 'raceId', 'driverId', 'constructorId', 'number', 'position', 'q1', 'q2', 'q3'],
    lambda name: NOT list_contains(header, name)) AS missing
FROM named
