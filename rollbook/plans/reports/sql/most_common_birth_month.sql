SELECT country, strftime(birth_date, '%m') AS birth_month, count(*) AS num
FROM people
GROUP BY country, birth_month
QUALIFY row_number() OVER (PARTITION BY country ORDER BY num DESC, birth_month NULLS LAST) = 1
