WITH firsts AS (
    SELECT id FROM releases WHERE master_id = 0
    UNION ALL
    SELECT id FROM (
        SELECT id, row_number() OVER (PARTITION BY master_id ORDER BY released ASC NULLS FIRST, id) AS rn
        FROM releases WHERE master_id <> 0
    ) WHERE rn = 1
),
credits AS (
    SELECT DISTINCT release_id, artist_id FROM release_artist
    WHERE artist_id IS NOT NULL AND release_id IN (SELECT id FROM firsts)
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS releases
FROM credits a JOIN credits b ON a.release_id = b.release_id AND a.artist_id < b.artist_id
GROUP BY a.artist_id, b.artist_id
