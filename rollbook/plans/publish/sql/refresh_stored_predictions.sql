SELECT row_id, first_name, last_name,
    if(call_id IS NULL, p.predicted_gender, a.predicted_gender) AS predicted_gender,
    if(call_id IS NULL, p.predicted_gender_score, a.predicted_gender_score) AS predicted_gender_score,
    if(call_id IS NULL, p.predicted_gender_probability, a.predicted_gender_probability)
        AS predicted_gender_probability,
    call_id IS NOT NULL AS refreshed,
    call_id IS NOT NULL AND lower(p.predicted_gender) IS DISTINCT FROM lower(a.predicted_gender) AS label_changed
FROM people p
LEFT JOIN answers a USING (first_name, last_name)
