SELECT *, count(*) OVER (PARTITION BY country, birth_month) AS num FROM birth_months
