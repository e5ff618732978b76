SELECT min(row_id) AS first_row_id, count(*) AS copies, * EXCLUDE (row_id) FROM people GROUP BY ALL
