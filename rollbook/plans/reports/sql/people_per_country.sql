SELECT country, count(*) AS people_count FROM people GROUP BY country
