SELECT DISTINCT first_name, last_name,
    '/gender/' || url_encode(first_name) || '/' || url_encode(last_name) AS request_path,
    coalesce(c.outcome, 'no_call') AS outcome, status_code, body
FROM feed_records
LEFT JOIN best_calls c USING (first_name, last_name)
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
