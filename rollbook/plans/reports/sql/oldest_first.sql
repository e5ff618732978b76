SELECT row_id, birth_date, age FROM people ORDER BY age DESC NULLS LAST, row_id
