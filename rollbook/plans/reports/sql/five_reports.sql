SELECT 1 AS report, * FROM above_average_age_by_country
UNION ALL BY NAME
SELECT 2 AS report, * FROM first_name_diversity_histogram
UNION ALL BY NAME
SELECT 3 AS report, * FROM prediction_accuracy_by_country
UNION ALL BY NAME
SELECT 4 AS report, * FROM most_common_birth_month
UNION ALL BY NAME
SELECT 5 AS report, * FROM second_highest_age_by_nationality
