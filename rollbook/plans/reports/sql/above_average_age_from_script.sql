SELECT * FROM above_average_age_by_country
