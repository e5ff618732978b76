SELECT state, count(*) AS people_count, count(DISTINCT first_name) AS distinct_names,
    count(*) FILTER (bearers = 1) AS single_names,
    pow(2, entropy(first_name)) AS effective_names
FROM (SELECT *, count(*) OVER (PARTITION BY state, first_name) AS bearers FROM people)
WHERE state IS NOT NULL AND first_name IS NOT NULL
GROUP BY state
