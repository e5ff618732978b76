SELECT * EXCLUDE (fetched_at) FROM feed_records
