SELECT record_id, number, name, coalesce(number || ' ' || name, number, name, '') AS address
FROM (SELECT DISTINCT record_id, unnest(location.street) FROM raw_records)
