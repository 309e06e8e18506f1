-- Every bronze price row with its typed month and price, null where they are unreadable.
SELECT *,
    CASE
        WHEN month LIKE '%0000%' THEN NULL
        WHEN month SIMILAR TO '\d{4}(/\d\d/|-\d\d-)\d\d'
            THEN try_strptime(replace(month, '/', '-'), '%Y-%m-%d')
        WHEN month SIMILAR TO '\d\d(/\d\d/|-\d\d-)\d{4}'
            THEN try_strptime(replace(month, '/', '-'), '%d-%m-%Y')
    END::DATE AS month_date,
    CASE WHEN gross_price SIMILAR TO '-?\d+(\.\d+)?' THEN abs(gross_price::DOUBLE) END AS price
FROM raw_prices
