-- DuckDB counts edits in bytes, so a code point beyond ASCII first becomes one foreign byte.
WITH discarded AS (
    SELECT city, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
        regexp_replace(lower(trim(city, ' ')), '[^\x00-\x7F]', '?', 'g') AS spelling
    FROM ${tidy_customers}
    WHERE city IS NOT NULL AND tidy_city IS NULL
    GROUP BY city
), compared AS (
    SELECT *, levenshtein(spelling, lower(served))::INT AS edits
    FROM (SELECT *, unnest(['Bengaluru', 'Hyderabad', 'New Delhi']) AS served FROM discarded)
)
SELECT city, row_count, customer_count,
    arg_min(served, edits) FILTER (edits <= 2) AS suggested_city,
    min(edits) FILTER (edits <= 2) AS distance
FROM compared
GROUP BY ALL
