SELECT country, count(*) AS people_count, count(age) AS known_ages, min(age) AS min_age, max(age) AS max_age,
    sign(sum(age)) * ((200 * abs(sum(age)) + count(age)) // (2 * count(age))) / 100 AS avg_age,
    median(age) AS median_age,
    stddev_samp(age) AS stddev_age
FROM people
GROUP BY country
