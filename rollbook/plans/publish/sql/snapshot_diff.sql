WITH stored AS (
    SELECT email, to_json(p) AS old_side
    FROM people p
    WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id DESC) = 1
),
incoming AS (
    SELECT email, to_json(r) AS new_side
    FROM feed_records r
    WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY fetched_at DESC, record_id DESC) = 1
),
compared AS (
    SELECT *, [
        name FOR name IN list_sort(json_keys(new_side))
        IF name NOT IN ('record_id', 'fetched_at') AND (old_side ->> name) IS DISTINCT FROM (new_side ->> name)
    ] AS differing
    FROM stored
    FULL JOIN incoming USING (email)
)
SELECT email,
    CASE
        WHEN old_side IS NULL THEN 'added'
        WHEN new_side IS NULL THEN 'removed'
        WHEN len(differing) > 0 THEN 'changed'
        ELSE 'same'
    END AS change_type,
    if(change_type = 'changed', array_to_string(differing, ','), '') AS changed_columns
FROM compared
