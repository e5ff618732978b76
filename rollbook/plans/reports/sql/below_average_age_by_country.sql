SELECT * FROM ages_beside_country_average WHERE age < avg_age
