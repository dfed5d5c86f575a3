WITH ranked AS (
    SELECT master_id, id, released,
           row_number() OVER (PARTITION BY master_id ORDER BY released ASC NULLS FIRST, id) AS rn
    FROM releases WHERE master_id <> 0
)
SELECT master_id, count(*) AS editions,
       CASE WHEN count(*) FILTER (WHERE released IS NULL) = 0 THEN min(released) END AS first_released,
       max(CASE WHEN rn = 1 THEN id END) AS first_id
FROM ranked GROUP BY master_id
