WITH RECURSIVE nodes AS (
    SELECT page_id, pos, run_id, fetched_at, NULL::VARCHAR AS field_path, record AS node FROM page_records
    UNION ALL
    SELECT page_id, pos, run_id, fetched_at, concat_ws('.', field_path, child.key), child.value
    FROM (
        SELECT *, unnest(map_entries(TRY_CAST(node AS MAP(VARCHAR, JSON)))) AS child
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
)
SELECT field_path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type,
    count(DISTINCT (page_id, pos)) AS record_count,
    count(DISTINCT run_id) AS run_count,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM nodes
WHERE field_path IS NOT NULL
GROUP BY ALL
