SELECT row_id, country, age,
    rank() OVER (PARTITION BY country ORDER BY age DESC NULLS LAST) AS age_rank,
    count(*) OVER (PARTITION BY country) AS group_size
FROM people
