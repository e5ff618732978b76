WITH fields AS (
    SELECT run_id, field_path, json_type(record, '$.' || field_path) AS found
    FROM (SELECT run_id, record, unnest(required_paths) AS field_path FROM page_records)
)
SELECT run_id, field_path,
    count(*) FILTER (found IS NULL) AS missing_count,
    count(*) FILTER (found = 'NULL') AS null_count,
    count(*) FILTER (found <> 'NULL') AS value_count
FROM fields
GROUP BY run_id, field_path
