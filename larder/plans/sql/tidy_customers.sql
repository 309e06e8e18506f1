-- Every bronze customer row with its cleaned name and city beside the raw ones.
SELECT *,
    array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(customer_name, ' '), ' ')],
        ' '
    ) AS tidy_name,
    CASE
        WHEN city IN ('Bengaluru', 'Bengaluruu', 'Bengalore') THEN 'Bengaluru'
        WHEN city IN ('Hyderabad', 'Hyderabadd', 'Hyderbad') THEN 'Hyderabad'
        WHEN city IN ('New Delhi', 'NewDelhi', 'NewDheli', 'NewDelhee') THEN 'New Delhi'
    END AS tidy_city
FROM raw_customers
