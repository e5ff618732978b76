WITH measured AS (
    SELECT {
        'is_text': typeof(min(COLUMNS(*))) = 'VARCHAR',
        'row_count': count(*),
        'known': count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'empty_count': count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END),
        'max_length': max(length(COLUMNS(*)::VARCHAR))
    }
    FROM (SELECT * EXCLUDE (row_id) FROM people)
)
SELECT column_name, m.row_count, m.row_count - m.known AS null_count, m.distinct_count,
    if(m.is_text, m.empty_count, NULL) AS empty_count,
    if(m.is_text, m.max_length, NULL) AS max_length
FROM (UNPIVOT measured ON COLUMNS(*) INTO NAME column_name VALUE m)
