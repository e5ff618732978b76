SELECT record_id, fetched_at, call_id, called_at, predicted_gender
FROM feed_records r
LEFT JOIN (SELECT * FROM decoded_calls WHERE outcome = 'ok') c
    ON c.first_name = r.first_name AND c.last_name = r.last_name
    AND called_at >= fetched_at AND called_at <= fetched_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY called_at, call_id) = 1
