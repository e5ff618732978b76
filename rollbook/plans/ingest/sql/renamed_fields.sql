SELECT record_id, first_name, last_name, nationality FROM feed_records
