WITH newest AS (
    SELECT *
    FROM people
    WHERE birth_date < DATE '2025-01-01' AND contains(email, '@')
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_id DESC) = 1
)
SELECT email, row_id, first_name, last_name, country,
    replace(strftime(birth_date, '2025-%m-%d'), '-02-29', '-02-28')::DATE AS birthday,
    (2025 - year(birth_date))::INTEGER AS turning_age
FROM newest
WHERE birthday BETWEEN DATE '2025-02-15' AND DATE '2025-03-16'
