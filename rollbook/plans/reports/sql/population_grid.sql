WITH points AS (
    SELECT age, TRY_CAST(latitude AS DECIMAL(38, 30)) AS lat, TRY_CAST(longitude AS DECIMAL(38, 30)) AS lon,
        regexp_full_match(latitude, '-?\d+(\.\d+)?') AND abs(lat) <= 90
            AND regexp_full_match(longitude, '-?\d+(\.\d+)?') AND abs(lon) <= 180 AS placed
    FROM people
)
SELECT if(placed, floor(lat), NULL)::INTEGER AS lat_cell, if(placed, floor(lon), NULL)::INTEGER AS lon_cell,
    count(*) AS people_count, avg(age) AS mean_age
FROM points
GROUP BY ALL
