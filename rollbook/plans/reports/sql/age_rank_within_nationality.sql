SELECT row_id, nationality, age,
    rank() OVER (PARTITION BY nationality ORDER BY age DESC NULLS LAST) AS age_rank,
    row_number() OVER (PARTITION BY nationality ORDER BY age DESC NULLS LAST, row_id) AS age_position,
    count(*) OVER (PARTITION BY nationality) AS group_size
FROM people
