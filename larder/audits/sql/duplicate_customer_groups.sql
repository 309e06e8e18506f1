-- Compares every pair in a city. DuckDB counts edits in bytes, which only narrows the pairs.
WITH RECURSIVE shops AS (
    SELECT customer_id::BIGINT AS id, city,
        nullif(regexp_replace(lower(customer_name), '[ \t]', '', 'g'), '') AS name
    FROM ${silver_customers}
    WHERE customer_id IS NOT NULL
), near AS MATERIALIZED (
    SELECT a.id AS own, b.id AS other, a.name AS x, b.name AS y
    FROM shops a JOIN shops b USING (city)
    WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 1
        THEN levenshtein(a.name, b.name) <= 4 END
), links AS MATERIALIZED (
    SELECT own, other FROM near
    WHERE list_bool_or([
        left(x, i) = left(y, i) AND (
            substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2))
            OR substr(x, i + 1) = substr(y, i + 2)
        )
        FOR i IN range(length(x) + 1)
    ])
), reached (id, member) AS (
    SELECT id, id FROM shops
    UNION
    SELECT id, other FROM reached JOIN links ON own = member
)
SELECT id::VARCHAR AS customer_id, min(member)::VARCHAR AS group_id, count(*) AS group_size
FROM reached
GROUP BY id
