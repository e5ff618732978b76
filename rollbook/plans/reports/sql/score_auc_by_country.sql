-- The rank-sum form, in which tied scores share the mean of their ranks.
WITH ranked AS (
    SELECT country, lower(gender) = lower(predicted_gender) AS correct,
        rank() OVER by_score + count(*) OVER by_score AS twice_the_rank
    FROM people
    WHERE gender IS NOT NULL AND predicted_gender IS NOT NULL AND NOT isnan(predicted_gender_score)
    WINDOW by_score AS (PARTITION BY country ORDER BY predicted_gender_score)
)
SELECT country,
    count(*) FILTER (correct) AS correct_count,
    count(*) FILTER (NOT correct) AS incorrect_count,
    (sum(twice_the_rank) FILTER (correct) - correct_count * (correct_count + 1))
        / nullif(2 * correct_count * incorrect_count, 0) AS auc
FROM ranked
GROUP BY country
