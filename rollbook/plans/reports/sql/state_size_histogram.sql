SELECT people_count, count(DISTINCT state) AS states_num
FROM (SELECT state, count(*) OVER (PARTITION BY state) AS people_count FROM people)
GROUP BY people_count
