SELECT country, avg_age FROM age_profile_by_country
