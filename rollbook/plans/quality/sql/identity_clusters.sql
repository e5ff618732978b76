WITH RECURSIVE contacts AS (
    SELECT *
    FROM (SELECT row_id, unnest(['email', 'cell']) AS kind, unnest([email, cell]) AS contact FROM people)
    WHERE contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 50
),
links AS (
    SELECT DISTINCT a.row_id AS here, b.row_id AS there FROM contacts a JOIN contacts b USING (kind, contact)
),
reach AS (
    SELECT row_id, row_id AS reached FROM people
    UNION
    SELECT row_id, there FROM reach JOIN links ON here = reached
)
SELECT row_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY row_id
