SELECT num_dist_last_names, count(state) AS states_num
FROM (SELECT state, count(DISTINCT last_name) AS num_dist_last_names FROM people GROUP BY state)
GROUP BY num_dist_last_names
