SELECT run_id, outcome, fetched, enriched,
    if(outcome = 'saved', fetched, 0) AS saved_rows,
    if(outcome = 'saved', 20, 0) AS saved_columns
FROM run_audit
