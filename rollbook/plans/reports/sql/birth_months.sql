SELECT row_id, country, strftime(birth_date, '%m') AS birth_month FROM people
