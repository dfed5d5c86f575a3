WITH firsts AS (
    SELECT id, title, released, country, master_id FROM releases WHERE master_id = 0
    UNION ALL
    SELECT id, title, released, country, master_id FROM (
        SELECT id, title, released, country, master_id,
               row_number() OVER (PARTITION BY master_id ORDER BY released ASC NULLS FIRST, id) AS rn
        FROM releases WHERE master_id <> 0
    ) WHERE rn = 1
)
SELECT * FROM firsts
