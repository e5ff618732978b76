SELECT record_id, 'no_name' AS problem
FROM feed_records
WHERE coalesce(first_name, '') = '' OR coalesce(last_name, '') = ''
UNION
SELECT record_id, 'bad_date'
FROM feed_records
WHERE birth_date IS NULL AND record_id IN (SELECT record_id FROM raw_records WHERE dob.date IS NOT NULL)
UNION
SELECT record_id, 'age_mismatch'
FROM feed_records
WHERE age <> year(fetched_at) - year(birth_date)
    - (strftime(fetched_at, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER
UNION
SELECT record_id, 'bad_coordinates'
FROM (SELECT record_id, unnest([latitude, longitude]) AS degrees, unnest([90, 180]) AS bound FROM feed_records)
WHERE NOT regexp_full_match(degrees, '-?0*\d{1,3}(\.\d+)?') OR abs(TRY_CAST(degrees AS DECIMAL(38, 30))) > bound
