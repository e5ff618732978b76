WITH dated AS (
    SELECT country, month(birth_date) AS month FROM people WHERE birth_date IS NOT NULL
),
calendars AS (
    SELECT country, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT country FROM dated)
),
counts AS (
    SELECT c.country, printf('%02d', c.month) AS birth_month, count(d.month) AS births
    FROM calendars c
    LEFT JOIN dated d ON d.country IS NOT DISTINCT FROM c.country AND d.month = c.month
    GROUP BY ALL
)
SELECT *,
    births / sum(births) OVER (PARTITION BY country) AS birth_share,
    birth_share / (nullif(sum(births) OVER (PARTITION BY birth_month), 0) / sum(births) OVER ()) AS lift
FROM counts
