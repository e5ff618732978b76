WITH quartiles AS (
    SELECT country, ages[(len(ages) + 3) // 4] AS q1_age, ages[(3 * len(ages) + 3) // 4] AS q3_age
    FROM (SELECT country, list(age ORDER BY age) AS ages FROM people WHERE age IS NOT NULL GROUP BY country)
)
SELECT row_id, country, age, q1_age, q3_age,
    CASE
        WHEN age < q1_age - 1.5 * (q3_age - q1_age) THEN 'low'
        WHEN age > q3_age + 1.5 * (q3_age - q1_age) THEN 'high'
    END AS side
FROM people
JOIN quartiles USING (country)
WHERE side IS NOT NULL
