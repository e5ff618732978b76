SELECT page_id, run_id, status_code, strlen(body) AS body_bytes, outcome, len(records) AS record_count
FROM decoded_pages
