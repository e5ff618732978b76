SELECT * EXCLUDE (run_id, fetched_at, record, required_paths) FROM page_records
