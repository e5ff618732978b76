SELECT state, count(DISTINCT first_name) AS num_dist_first_names FROM people GROUP BY state
