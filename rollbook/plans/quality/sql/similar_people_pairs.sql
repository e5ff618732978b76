-- DuckDB counts edits in bytes, so the letters of each pair are first replaced by one-byte stand-ins.
WITH named AS (
    SELECT row_id, birth_date, country, regexp_extract_all(first_name || ' ' || last_name, '(?s).') AS letters
    FROM people
),
pairs AS (
    SELECT a.row_id AS left_row_id, b.row_id AS right_row_id, a.letters AS one, b.letters AS other,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM named a
    JOIN named b USING (birth_date, country)
    WHERE a.row_id < b.row_id AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT left_row_id, right_row_id,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
    )::INTEGER AS edits
FROM pairs
WHERE edits <= 2
