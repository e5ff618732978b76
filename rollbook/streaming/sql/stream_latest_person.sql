SELECT *
FROM feed_records
WHERE email <> ''
QUALIFY row_number() OVER (PARTITION BY email ORDER BY fetched_at DESC, record_id DESC) = 1
