SELECT run_id, fetched, enriched, fetched AS saved_rows, 20 AS saved_columns
FROM run_audit
WHERE outcome = 'saved'
ORDER BY started_at DESC, run_id DESC
LIMIT 1
