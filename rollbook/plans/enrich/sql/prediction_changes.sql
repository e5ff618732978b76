WITH steps AS (
    SELECT call_id, lag(call_id) OVER history AS previous_call_id, first_name, last_name, called_at,
        lag(predicted_gender) OVER history AS old_gender, predicted_gender AS new_gender,
        lag(predicted_gender_probability) OVER history AS old_probability,
        predicted_gender_probability AS new_probability,
        lag(predicted_gender_score) OVER history AS old_score, predicted_gender_score AS new_score
    FROM decoded_calls
    WHERE outcome = 'ok' AND first_name IS NOT NULL AND last_name IS NOT NULL
    WINDOW history AS (PARTITION BY first_name, last_name ORDER BY called_at, call_id)
)
SELECT * EXCLUDE (old_score, new_score), lower(old_gender) IS DISTINCT FROM lower(new_gender) AS label_flipped
FROM steps
WHERE previous_call_id IS NOT NULL
    AND (label_flipped OR old_score IS DISTINCT FROM new_score OR old_probability IS DISTINCT FROM new_probability)
