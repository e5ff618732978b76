SELECT row_id, birth_date, age FROM people ORDER BY age NULLS FIRST, row_id
