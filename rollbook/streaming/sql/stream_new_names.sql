SELECT first_name, last_name FROM feed_records WHERE first_name IS NOT NULL AND last_name IS NOT NULL
EXCEPT
SELECT first_name, last_name FROM answers
