SELECT country, count(*) - count(gender) AS without_gender, count(*) - count(predicted_gender) AS without_prediction
FROM people
GROUP BY country
