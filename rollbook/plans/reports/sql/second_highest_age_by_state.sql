WITH people AS (SELECT * REPLACE (state AS nationality) FROM people)
SELECT nationality AS state, second_highest_age FROM second_highest_age_by_nationality
