SELECT * EXCLUDE (row_id) FROM people
