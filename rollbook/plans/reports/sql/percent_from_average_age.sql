SELECT row_id, 100 * (age - avg_age) / nullif(avg_age, 0) AS percent_above_average FROM ages_beside_country_average
