WITH sums AS (
    SELECT first_name, last_name, gender, country, age,
        sum(age) OVER compatriots AS total, count(age) OVER compatriots AS known
    FROM people
    WHERE country IS NOT NULL AND age IS NOT NULL
    WINDOW compatriots AS (PARTITION BY country)
)
SELECT * EXCLUDE (total, known),
    sign(total) * ((200 * abs(total) + known) // (2 * known)) / 100 AS avg_age,
    age - avg_age AS difference
FROM sums
WHERE age > avg_age
