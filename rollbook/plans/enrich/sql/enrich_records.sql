SELECT r.* EXCLUDE (fetched_at), predicted_gender, predicted_gender_score, predicted_gender_probability,
    call_id IS NOT NULL AS answered
FROM feed_records r
LEFT JOIN answers USING (first_name, last_name)
