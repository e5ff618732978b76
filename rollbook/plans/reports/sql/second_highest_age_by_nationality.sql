SELECT nationality, ages[2] AS second_highest_age
FROM (SELECT nationality, list(age ORDER BY age DESC NULLS LAST) AS ages FROM people GROUP BY nationality)
WHERE len(ages) > 1 AND ages[1] IS DISTINCT FROM ages[2]
