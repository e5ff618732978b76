SELECT state,
    (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, first_name))::INTEGER AS place,
    first_name,
    count(*) AS bearers,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS name_share
FROM people
WHERE state IS NOT NULL AND first_name IS NOT NULL
GROUP BY state, first_name
QUALIFY place <= 5
