-- Each record of the feed once, flat.
SELECT DISTINCT record_id, fetched_at,
    name.first AS first_name, name.last AS last_name, name.title, gender, email, phone, cell, nat AS nationality,
    try_strptime(regexp_extract(dob.date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS birth_date,
    dob.age,
    concat_ws(' ', location.street.number, location.street.name) AS address,
    location.city, location.state, location.country, location.postcode,
    location.coordinates.latitude, location.coordinates.longitude
FROM raw_records
