WITH people AS (SELECT * REPLACE (nationality AS country) FROM people)
SELECT * RENAME (country AS nationality) FROM prediction_accuracy_by_country
