-- Each page record with the 20 stored columns and its verdict.
SELECT r.* EXCLUDE (fetched_at, record, required_paths),
    a.predicted_gender, a.predicted_gender_score, a.predicted_gender_probability,
    a.call_id IS NOT NULL AS answered,
    CASE
        WHEN len([path FOR path IN required_paths IF json_exists(record, '$.' || path)]) < 18 THEN 'missing_field'
        WHEN a.call_id IS NULL THEN 'lookup_failed'
        WHEN (record ->> '$.dob.date') IS NOT NULL AND birth_date IS NULL THEN 'bad_date'
        ELSE 'loaded'
    END AS verdict
FROM page_records r
LEFT JOIN answers a ON a.first_name = r.first_name AND a.last_name = r.last_name
