WITH hours AS (
    SELECT date_trunc('hour', called_at) AS hour_start,
        count(*) AS calls,
        count(*) FILTER (outcome = 'ok') AS ok_calls,
        count(*) FILTER (outcome = 'bad_reply') AS bad_replies,
        count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
        count(*) FILTER (outcome = 'http_error') AS http_errors,
        count(*) FILTER (outcome = 'timeout') AS timeouts,
        count(*) FILTER (outcome = 'request_error') AS request_errors,
        list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS durations
    FROM decoded_calls
    GROUP BY hour_start
)
SELECT * EXCLUDE (durations),
    durations[(50 * len(durations) + 99) // 100] AS p50_ms,
    durations[(95 * len(durations) + 99) // 100] AS p95_ms
FROM hours
