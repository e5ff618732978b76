SELECT call_id, first_name, last_name, outcome,
    predicted_gender, predicted_gender_score, predicted_gender_probability
FROM decoded_calls
