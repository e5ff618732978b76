SELECT row_id, first_name, last_name, gender, predicted_gender, predicted_gender_probability AS probability
FROM people
WHERE lower(gender) <> lower(predicted_gender) AND probability BETWEEN 0.9 AND 1
