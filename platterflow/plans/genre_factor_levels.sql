WITH tempo AS (
    SELECT regexp_replace(string_split(style_genre, '|')[1], '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS genre,
           regexp_replace(string_split(style_genre, '|')[2], '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS style,
           estimated_bpm, estimated_natural_sound_pct
    FROM bpm_and_sound_neutrality
),
levels AS (SELECT genre, dense_rank() OVER (ORDER BY genre) AS genre_code FROM (SELECT DISTINCT genre FROM tempo WHERE genre IS NOT NULL))
SELECT t.genre, t.style, l.genre_code FROM tempo t LEFT JOIN levels l ON l.genre = t.genre
