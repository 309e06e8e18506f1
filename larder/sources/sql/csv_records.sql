-- The header names and the fields of every data line in a table called csv_files.
WITH files AS (
    SELECT file_name, strlen(content) AS file_size,
        regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS lines
    FROM csv_files
), records AS (
    SELECT file_name, file_size, string_split(lower(lines[1]), ',') AS names,
        unnest(lines[2:]) AS line
    FROM files
)
SELECT file_name, file_size, names,
    [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM records
WHERE line NOT SIMILAR TO '[ \t]*'
