SELECT country,
    list_max([k FOR k IN range(10) IF predicted_gender_probability >= k / 10])::INTEGER AS band,
    count(*) AS record_count,
    avg(predicted_gender_probability) AS mean_probability,
    count(*) FILTER (lower(gender) = lower(predicted_gender)) / count(*) AS accuracy
FROM people
WHERE gender IS NOT NULL AND predicted_gender IS NOT NULL AND predicted_gender_probability BETWEEN 0 AND 1
GROUP BY ALL
