SELECT first_name, last_name, call_id, called_at,
    predicted_gender, predicted_gender_score, predicted_gender_probability
FROM decoded_calls
WHERE outcome = 'ok' AND first_name IS NOT NULL AND last_name IS NOT NULL
