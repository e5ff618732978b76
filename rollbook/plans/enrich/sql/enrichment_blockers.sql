WITH last_calls AS (
    SELECT first_name, last_name, outcome
    FROM decoded_calls
    QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY called_at DESC, call_id DESC) = 1
),
blocked AS (
    SELECT run_id, first_name, last_name,
        if(first_name IS NULL OR last_name IS NULL, 'null_name', coalesce(outcome, 'no_call')) AS reason
    FROM page_records
    LEFT JOIN last_calls USING (first_name, last_name)
    ANTI JOIN answers USING (first_name, last_name)
)
SELECT run_id, reason, count(*) AS blocked_records,
    count(DISTINCT (first_name, last_name)) FILTER (reason <> 'null_name') AS name_pairs
FROM blocked
GROUP BY run_id, reason
