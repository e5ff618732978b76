SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY page_id, pos))::INTEGER AS seq,
    page_id, pos, first_name, last_name, email
FROM page_records
JOIN load_runs USING (run_id)
QUALIFY seq <= least(coalesce(requested, 300), 300)
