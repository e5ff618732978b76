WITH members AS (
    SELECT cluster_id, people.* FROM people JOIN identity_clusters USING (row_id)
),
newest_values AS (
    SELECT arg_max(COLUMNS(* EXCLUDE (row_id)), if(COLUMNS(* EXCLUDE (row_id))::VARCHAR <> '', row_id, NULL))
    FROM (SELECT COLUMNS(lambda name: name NOT LIKE 'predicted%') FROM members)
    GROUP BY cluster_id
),
newest_predictions AS (
    SELECT cluster_id, count(*) AS merged_rows,
        arg_max_null(COLUMNS('^predicted.*'), if(predicted_gender <> '', row_id, NULL))
    FROM members
    GROUP BY cluster_id
)
SELECT cluster_id, merged_rows, * EXCLUDE (cluster_id, merged_rows)
FROM newest_values
JOIN newest_predictions USING (cluster_id)
