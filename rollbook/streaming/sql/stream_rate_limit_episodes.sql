WITH refusals AS (
    SELECT called_at, called_at > lag(called_at) OVER (ORDER BY called_at) + INTERVAL 5 MINUTE AS after_pause
    FROM (SELECT DISTINCT call_id, called_at FROM name_calls WHERE status_code = 429)
)
SELECT min(called_at) AS first_call_at, max(called_at) AS last_call_at, count(*) AS refused_calls
FROM (SELECT called_at, count(*) FILTER (after_pause) OVER (ORDER BY called_at) AS episode FROM refusals)
GROUP BY episode
