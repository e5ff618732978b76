SELECT DISTINCT nationality,
    (dense_rank() OVER (PARTITION BY nationality ORDER BY age DESC))::INTEGER AS place,
    age,
    count(*) OVER (PARTITION BY nationality, age) AS holders
FROM people
WHERE age IS NOT NULL
QUALIFY place <= 3
