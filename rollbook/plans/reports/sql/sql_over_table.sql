SELECT nationality, country, count(*) AS residents,
    (20000 * count(*) + nationals) // (2 * nationals) / 100 AS percent_of_nationality
FROM (SELECT *, count(*) OVER (PARTITION BY nationality) AS nationals FROM people)
GROUP BY nationality, country, nationals
