WITH by_name AS (
    SELECT country, first_name,
        count(*) FILTER (lower(gender) <> lower(predicted_gender)) AS wrong_count,
        count(*) AS record_count
    FROM people
    WHERE first_name IS NOT NULL AND gender IS NOT NULL AND predicted_gender IS NOT NULL
    GROUP BY country, first_name
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY wrong_count DESC, first_name))::INTEGER AS place,
    first_name, wrong_count, record_count
FROM by_name
WHERE wrong_count > 0
QUALIFY place <= 10
