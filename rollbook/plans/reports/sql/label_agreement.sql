SELECT gender, predicted_gender, lower(gender) = lower(predicted_gender) AS correct, count(*) AS record_count
FROM checkable_predictions
GROUP BY ALL
