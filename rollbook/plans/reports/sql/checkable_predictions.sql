SELECT row_id, gender, predicted_gender, predicted_gender_score, predicted_gender_probability
FROM people
WHERE gender IS NOT NULL AND predicted_gender IS NOT NULL
