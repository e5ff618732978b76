WITH updates AS (
    SELECT r.* EXCLUDE (fetched_at), predicted_gender, predicted_gender_score, predicted_gender_probability
    FROM feed_records r
    JOIN answers USING (first_name, last_name)
    WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT row_id, record_id, if(row_id IS NULL, 'inserted', 'updated') AS action, u.* EXCLUDE (record_id)
FROM updates u
LEFT JOIN people USING (email)
UNION ALL
SELECT row_id, NULL, 'kept', p.* EXCLUDE (row_id)
FROM people p
ANTI JOIN updates USING (email)
