WITH scored AS (
    SELECT country, lower(gender) AS actual, lower(predicted_gender) AS predicted
    FROM people
    WHERE gender IS NOT NULL AND predicted_gender IS NOT NULL
),
gender_labels AS (
    SELECT country, actual AS gender_label FROM scored UNION SELECT country, predicted FROM scored
)
SELECT l.country, gender_label,
    count(*) FILTER (actual = gender_label) AS actual_count,
    count(*) FILTER (predicted = gender_label) AS predicted_count,
    count(*) FILTER (actual = gender_label AND predicted = gender_label) AS correct_count,
    correct_count / nullif(predicted_count, 0) AS label_precision,
    correct_count / nullif(actual_count, 0) AS label_recall
FROM gender_labels l
JOIN scored s ON s.country IS NOT DISTINCT FROM l.country
GROUP BY l.country, gender_label
