SELECT fetched_at::DATE AS fetch_date, country,
    count(*) AS total_records,
    count(*) FILTER (lower(gender) = lower(predicted_gender)) AS correct_predictions,
    total_records - correct_predictions AS incorrect_predictions,
    (20000 * correct_predictions + total_records) // (2 * total_records) / 100 AS prediction_accuracy_percent
FROM feed_records
JOIN answers USING (first_name, last_name)
WHERE gender IS NOT NULL AND predicted_gender IS NOT NULL
GROUP BY fetch_date, country
