SELECT country,
    count(*) AS total_records,
    count(*) FILTER (agrees) AS correct_predictions,
    count(*) FILTER (NOT agrees) AS incorrect_predictions,
    (20000 * correct_predictions + total_records) // (2 * total_records) / 100 AS prediction_accuracy_percent
FROM (SELECT country, lower(gender) = lower(predicted_gender) AS agrees FROM people)
WHERE agrees IS NOT NULL
GROUP BY country
