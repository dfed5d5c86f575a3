WITH titled AS (
    SELECT id, master_id,
           nullif(trim(regexp_replace(lower(title), '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS title
    FROM releases
),
mains AS (
    SELECT DISTINCT release_id, artist_id FROM release_artist WHERE extra = 0 AND artist_id <> 194
)
SELECT r.id AS release_id, m.master_id, count(DISTINCT m.id) AS editions
FROM titled r
JOIN mains a ON a.release_id = r.id
JOIN titled m ON m.title = r.title AND m.master_id <> 0
JOIN mains b ON b.release_id = m.id AND b.artist_id = a.artist_id
WHERE r.master_id = 0
GROUP BY r.id, m.master_id
