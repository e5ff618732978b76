WITH demand AS (
    SELECT first_name, last_name, count(*) AS waiting
    FROM (
        SELECT first_name, last_name FROM feed_records
        UNION ALL
        SELECT first_name, last_name FROM people WHERE predicted_gender IS NULL
    )
    ANTI JOIN answers USING (first_name, last_name)
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    GROUP BY first_name, last_name
)
SELECT *,
    row_number() OVER queue AS queue_position,
    (row_number() OVER queue + 99) // 100 AS plan_day,
    (sum(waiting) OVER queue)::BIGINT AS covered
FROM demand
WINDOW queue AS (ORDER BY waiting DESC, first_name, last_name)
