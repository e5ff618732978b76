SELECT run_id, page_id, pos, field_path
FROM (SELECT *, unnest(required_paths) AS field_path FROM page_records)
WHERE json_exists(record, '$.' || field_path) IS NOT TRUE
