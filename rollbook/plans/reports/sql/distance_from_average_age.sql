SELECT row_id, abs(age - avg_age) AS difference FROM ages_beside_country_average
