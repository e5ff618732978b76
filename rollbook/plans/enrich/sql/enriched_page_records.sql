SELECT page_id, pos, * EXCLUDE (page_id, pos, verdict) FROM judged_records
