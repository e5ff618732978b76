-- The stored table after all runs: the batch of the latest saved run, or else the rows from before.
WITH latest AS (
    SELECT run_id FROM run_audit WHERE outcome = 'saved' ORDER BY started_at DESC, run_id DESC LIMIT 1
)
SELECT * EXCLUDE (page_id, run_id, pos, answered, verdict)
FROM judged_records
WHERE run_id IN (SELECT run_id FROM latest)
UNION ALL
SELECT * EXCLUDE (row_id) FROM people WHERE NOT EXISTS (SELECT * FROM latest)
