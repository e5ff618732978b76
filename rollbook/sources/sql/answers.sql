-- The latest ok call of each name pair.
SELECT first_name, last_name, call_id, called_at,
    min(called_at) OVER (PARTITION BY first_name, last_name) AS first_answered_at,
    predicted_gender, predicted_gender_score, predicted_gender_probability
FROM decoded_calls
WHERE outcome = 'ok' AND first_name IS NOT NULL AND last_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY called_at DESC, call_id DESC) = 1
