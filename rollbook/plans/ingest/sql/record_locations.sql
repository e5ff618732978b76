SELECT page_id, pos, run_id, email FROM page_records
