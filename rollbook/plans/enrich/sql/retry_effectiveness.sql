WITH followed AS (
    SELECT outcome, called_at,
        min(called_at) FILTER (outcome = 'ok') OVER (
            PARTITION BY first_name, last_name ORDER BY called_at, call_id
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS answered_at
    FROM decoded_calls
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT outcome, count(*) AS failed_calls, count(answered_at) AS answered_later,
    sum(epoch_us(answered_at) - epoch_us(called_at)) / 1000000 / answered_later AS mean_wait_seconds
FROM followed
WHERE outcome <> 'ok'
GROUP BY outcome
