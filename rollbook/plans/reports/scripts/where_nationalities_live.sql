-- Where does each nationality live? Unknown values are groups too; no row is left out.

CREATE OR REPLACE TEMPORARY VIEW residents_by_nationality AS
SELECT nationality, country, count(*) AS residents
FROM people
GROUP BY nationality, country;

/* Hundredths of a percent are worked out in whole numbers; that keeps the rounding exact. */
SELECT
    nationality,
    country,
    residents,
    ((20000 * residents + nationals) DIV (2 * nationals)) / 100 AS percent_of_nationality
FROM (
    SELECT *, sum(residents) OVER (PARTITION BY nationality) AS nationals
    FROM residents_by_nationality
);
