WITH people AS (SELECT * REPLACE (state AS country) FROM people)
SELECT country AS state, birth_month AS month, num FROM most_common_birth_month
