SELECT if(first_name IS NULL OR last_name IS NULL, 'null_name', coalesce(outcome, 'no_call')) AS reason,
    count(*) AS blocked_records,
    count(DISTINCT (first_name, last_name)) FILTER (first_name IS NOT NULL AND last_name IS NOT NULL) AS name_pairs
FROM feed_records
LEFT JOIN best_calls USING (first_name, last_name)
WHERE reason <> 'ok'
GROUP BY reason
