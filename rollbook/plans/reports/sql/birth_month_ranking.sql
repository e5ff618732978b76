SELECT country, birth_month, count(*) AS num,
    (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, birth_month NULLS LAST))::INTEGER AS place
FROM birth_months
GROUP BY country, birth_month
