WITH means AS (
    SELECT state, sign(sum(age)) * ((200 * abs(sum(age)) + count(age)) // (2 * count(age))) / 100 AS avg_age
    FROM people
    GROUP BY state
)
SELECT row_id, state, age, avg_age, age - avg_age AS difference
FROM people
JOIN means USING (state)
WHERE age > avg_age
