-- The latest ok call of each name pair, or else its latest call.
SELECT first_name, last_name, outcome, status_code, body
FROM decoded_calls
QUALIFY row_number() OVER (
    PARTITION BY first_name, last_name ORDER BY outcome = 'ok' DESC, called_at DESC, call_id DESC
) = 1
