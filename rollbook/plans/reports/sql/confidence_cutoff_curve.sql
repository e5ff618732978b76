SELECT DISTINCT predicted_gender_probability AS cutoff,
    count(*) OVER at_least AS kept,
    count(*) FILTER (lower(gender) = lower(predicted_gender)) OVER at_least AS kept_correct,
    kept / count(*) OVER () AS coverage,
    kept_correct / kept AS accuracy
FROM people
WHERE gender IS NOT NULL AND predicted_gender IS NOT NULL AND predicted_gender_probability BETWEEN 0 AND 1
WINDOW at_least AS (ORDER BY predicted_gender_probability DESC)
