SELECT run_id, count(*) AS pages, count(records) AS readable_pages, sum(len(records))::BIGINT AS record_count
FROM decoded_pages
GROUP BY run_id
