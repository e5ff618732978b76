SELECT DISTINCT record_id, dob.date AS sent, birth_date FROM raw_records JOIN feed_records USING (record_id)
