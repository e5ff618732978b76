-- Each record of the readable pages, raw and flat.
SELECT page_id, run_id, fetched_at, pos::INTEGER AS pos, record,
    record ->> '$.name.first' AS first_name,
    record ->> '$.name.last' AS last_name,
    record ->> '$.name.title' AS title,
    record ->> '$.gender' AS gender,
    record ->> '$.email' AS email,
    record ->> '$.phone' AS phone,
    record ->> '$.cell' AS cell,
    record ->> '$.nat' AS nationality,
    try_strptime(regexp_extract(record ->> '$.dob.date', '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS birth_date,
    TRY_CAST(record ->> '$.dob.age' AS BIGINT) AS age,
    concat_ws(' ', record ->> '$.location.street.number', record ->> '$.location.street.name') AS address,
    record ->> '$.location.city' AS city,
    record ->> '$.location.state' AS state,
    record ->> '$.location.country' AS country,
    record ->> '$.location.postcode' AS postcode,
    record ->> '$.location.coordinates.latitude' AS latitude,
    record ->> '$.location.coordinates.longitude' AS longitude,
    [
        'name.first', 'name.last', 'name.title', 'gender', 'email', 'phone', 'cell', 'nat', 'dob.date', 'dob.age',
        'location.street.number', 'location.street.name', 'location.city', 'location.state', 'location.country',
        'location.postcode', 'location.coordinates.latitude', 'location.coordinates.longitude'
    ] AS required_paths
FROM (
    SELECT page_id, run_id, fetched_at, unnest(range(len(records))) AS pos, unnest(records) AS record
    FROM decoded_pages
)
