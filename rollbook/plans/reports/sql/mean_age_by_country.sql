SELECT country, avg(age) AS mean_age FROM people GROUP BY country
