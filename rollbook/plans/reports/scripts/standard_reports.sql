-- The five standard reports in Spark SQL, as a starting point for analysts' own scripts.
-- Each counts before it ranks, so no window ever holds the rows of a whole country.

-- 1. People older than the average of their country.
WITH totals AS (
    SELECT country, sum(age) AS years, count(age) AS known FROM people WHERE age IS NOT NULL GROUP BY country
),
means AS (
    SELECT country, ((200 * years + if(years < 0, -known, known)) DIV (2 * known)) / 100 AS avg_age FROM totals
)
SELECT first_name, last_name, gender, country, age, avg_age, age - avg_age AS difference
FROM people
JOIN means USING (country)
WHERE age > avg_age
ORDER BY difference, first_name;

-- 2. States by their number of distinct first names.
SELECT num_dist_first_names, count(state) AS states_num
FROM (SELECT state, count(DISTINCT first_name) AS num_dist_first_names FROM people GROUP BY ALL)
GROUP BY ALL
ORDER BY num_dist_first_names;

-- 3. Accuracy of the gender predictions per country.
WITH verdicts AS (
    SELECT country, lower(gender) = lower(predicted_gender) AS agrees FROM people
),
tallies AS (
    SELECT country, count(*) AS scored, count_if(agrees) AS hits FROM verdicts WHERE agrees IS NOT NULL GROUP BY ALL
)
SELECT
    country,
    scored AS total_records,
    hits AS correct_predictions,
    scored - hits AS incorrect_predictions,
    ((20000 * hits + scored) DIV (2 * scored)) / 100 AS prediction_accuracy_percent
FROM tallies
ORDER BY prediction_accuracy_percent DESC;

-- 4. The most common birth month per country. The earliest of tied months wins.
WITH months AS (
    SELECT country, date_format(birth_date, 'MM') AS month, count(*) AS births FROM people GROUP BY ALL
)
SELECT country, min_by(month, (-births, month IS NULL, month)) AS birth_month, max(births) AS num
FROM months
GROUP BY country
ORDER BY num;

-- 5. The runner-up age per nationality: the one with exactly one person above it.
WITH ages AS (
    SELECT nationality, age, count(*) AS holders FROM people GROUP BY ALL
),
placed AS (
    SELECT *, sum(holders) OVER (PARTITION BY nationality ORDER BY age DESC NULLS LAST) - holders AS older FROM ages
)
SELECT nationality, age AS second_highest_age
FROM placed
WHERE older = 1
ORDER BY second_highest_age DESC NULLS LAST;
