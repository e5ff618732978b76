WITH name_sets AS (
    SELECT state, first_name, count(*) OVER (PARTITION BY state) AS set_size
    FROM (SELECT DISTINCT state, first_name FROM people WHERE state IS NOT NULL AND first_name IS NOT NULL)
),
neighbours AS (
    SELECT a.state, b.state AS other_state, count(*) AS shared_names,
        count(*) / (a.set_size + b.set_size - count(*)) AS similarity
    FROM name_sets a
    JOIN name_sets b ON a.first_name = b.first_name AND a.state <> b.state
    GROUP BY a.state, b.state, a.set_size, b.set_size
)
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY similarity DESC, other_state))::INTEGER AS place,
    other_state, shared_names, similarity
FROM neighbours
QUALIFY place <= 3
