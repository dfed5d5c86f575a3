WITH firsts AS (
    SELECT id, title, released, country, master_id FROM releases WHERE master_id = 0
    UNION ALL
    SELECT id, title, released, country, master_id FROM (
        SELECT id, title, released, country, master_id,
               row_number() OVER (PARTITION BY master_id ORDER BY released ASC NULLS FIRST, id) AS rn
        FROM releases WHERE master_id <> 0
    ) WHERE rn = 1
),
flagged AS (
    SELECT CASE WHEN regexp_full_match(substr(released, 1, 4), '[0-9]{4}')
                THEN CAST(substr(released, 1, 4) AS INTEGER) // 10 * 10 END AS decade,
           id IN (SELECT release_id FROM release_artist WHERE artist_id = 194) AS hit
    FROM firsts
)
SELECT decade, count(*) AS releases, count(*) FILTER (WHERE hit) AS compilations,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM flagged GROUP BY decade
