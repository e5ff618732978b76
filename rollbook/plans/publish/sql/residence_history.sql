WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY email ORDER BY fetched_at, record_id) AS step,
        row_number() OVER (
            PARTITION BY email, address, city, state, country, postcode ORDER BY fetched_at, record_id
        ) AS step_at_residence
    FROM feed_records
    WHERE email <> ''
),
stays AS (
    SELECT email, address, city, state, country, postcode,
        min(step) AS first_step, min(fetched_at) AS valid_from, count(*) AS record_count
    FROM islands
    GROUP BY email, address, city, state, country, postcode, step - step_at_residence
)
SELECT email, row_number() OVER history AS stay_number, address, city, state, country, postcode,
    valid_from, lead(valid_from) OVER history AS valid_to, record_count
FROM stays
WINDOW history AS (PARTITION BY email ORDER BY first_step)
