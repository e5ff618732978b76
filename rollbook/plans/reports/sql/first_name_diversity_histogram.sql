SELECT num_dist_first_names, count(state) AS states_num
FROM (
    SELECT state, count(first_name) AS num_dist_first_names
    FROM (SELECT DISTINCT state, first_name FROM people)
    GROUP BY state
)
GROUP BY num_dist_first_names
