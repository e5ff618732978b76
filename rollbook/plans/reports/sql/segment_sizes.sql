SELECT grouping(country, gender, age_decade)::INTEGER AS rolled_up, country, gender, age_decade,
    count(*) AS people_count,
    count(DISTINCT email) FILTER (email <> '') AS distinct_emails
FROM (SELECT country, lower(gender) AS gender, floor(age / 10)::BIGINT * 10 AS age_decade, email FROM people)
GROUP BY CUBE (country, gender, age_decade)
HAVING count(*) > 0
