SELECT country, (20000 * count(predicted_gender) + count(*)) // (2 * count(*)) / 100 AS predicted_percent
FROM people
GROUP BY country
