SELECT * EXCLUDE (run_id, answered, verdict)
FROM judged_records
QUALIFY bool_and(verdict = 'loaded') OVER (PARTITION BY page_id)
