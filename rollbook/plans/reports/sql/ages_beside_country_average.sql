SELECT row_id, country, age, avg_age FROM people JOIN rounded_age_by_country USING (country)
