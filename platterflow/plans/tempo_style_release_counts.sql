WITH firsts AS (
    SELECT id, title, released, country, master_id FROM releases WHERE master_id = 0
    UNION ALL
    SELECT id, title, released, country, master_id FROM (
        SELECT id, title, released, country, master_id,
               row_number() OVER (PARTITION BY master_id ORDER BY released ASC NULLS FIRST, id) AS rn
        FROM releases WHERE master_id <> 0
    ) WHERE rn = 1
),
tempo AS (
    SELECT regexp_replace(string_split(style_genre, '|')[1], '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS genre,
           regexp_replace(string_split(style_genre, '|')[2], '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS style,
           estimated_bpm, estimated_natural_sound_pct
    FROM bpm_and_sound_neutrality
),
pairs AS (
    SELECT genre, style, avg(estimated_bpm) AS estimated_bpm, avg(estimated_natural_sound_pct) AS estimated_natural_sound_pct
    FROM tempo WHERE genre IS NOT NULL AND style IS NOT NULL GROUP BY genre, style
),
counts AS (
    SELECT g.genre, s.style, count(DISTINCT g.release_id) AS releases
    FROM release_genre g JOIN release_style s ON s.release_id = g.release_id
    WHERE g.release_id IN (SELECT id FROM firsts)
    GROUP BY g.genre, s.style
)
SELECT p.genre, p.style, p.estimated_bpm, p.estimated_natural_sound_pct, coalesce(c.releases, 0) AS releases
FROM pairs p LEFT JOIN counts c ON c.genre = p.genre AND c.style = p.style
