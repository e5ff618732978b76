-- Each run with its outcome and counts.
WITH page_faults AS (
    SELECT run_id, list(DISTINCT outcome) AS page_outcomes FROM decoded_pages GROUP BY run_id
),
record_faults AS (
    SELECT run_id, list(DISTINCT verdict) AS verdicts, count(*) AS fetched, count(*) FILTER (answered) AS enriched
    FROM judged_records
    GROUP BY run_id
)
SELECT run_id, started_at,
    CASE
        WHEN NOT key_present THEN 'no_key'
        WHEN 'http_error' IN page_outcomes THEN 'http_error'
        WHEN 'bad_page' IN page_outcomes THEN 'bad_page'
        WHEN 'missing_field' IN verdicts THEN 'missing_field'
        WHEN enriched < fetched THEN 'lookup_failed'
        WHEN 'bad_date' IN verdicts THEN 'bad_date'
        WHEN fetched IS NULL THEN 'empty'
        ELSE 'saved'
    END AS outcome,
    coalesce(fetched, 0) AS fetched,
    coalesce(enriched, 0) AS enriched
FROM load_runs
LEFT JOIN page_faults USING (run_id)
LEFT JOIN record_faults USING (run_id)
