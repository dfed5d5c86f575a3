WITH firsts AS (
    SELECT id, title, released, country, master_id FROM releases WHERE master_id = 0
    UNION ALL
    SELECT id, title, released, country, master_id FROM (
        SELECT id, title, released, country, master_id,
               row_number() OVER (PARTITION BY master_id ORDER BY released ASC NULLS FIRST, id) AS rn
        FROM releases WHERE master_id <> 0
    ) WHERE rn = 1
),
credits AS (
    SELECT release_id, artist_id, count(*) OVER (PARTITION BY release_id) AS artists_in_album
    FROM release_artist
),
genre_lists AS (
    SELECT release_id, list_sort(list(genre), 'ASC', 'NULLS LAST') AS genres FROM release_genre GROUP BY release_id
),
style_lists AS (
    SELECT release_id, list_sort(list(style), 'ASC', 'NULLS LAST') AS styles FROM release_style GROUP BY release_id
),
enriched AS (
    SELECT f.id, f.title, f.released, f.country, f.master_id,
           coalesce(g.genres, []::VARCHAR[]) AS genres,
           coalesce(s.styles, []::VARCHAR[]) AS styles,
           c.artist_id, c.artists_in_album
    FROM firsts f
    JOIN credits c ON c.release_id = f.id AND c.artists_in_album <= 3
    LEFT JOIN genre_lists g ON g.release_id = f.id
    LEFT JOIN style_lists s ON s.release_id = f.id
),
cleaned AS (
    SELECT release_id, sequence, duration,
           regexp_replace(duration, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', '', 'g') AS clean
    FROM release_track
),
parsed AS (
    SELECT release_id, sequence, duration, clean,
           regexp_full_match(coalesce(clean, ''), '[0-9]+:[0-9]+') AS shaped,
           TRY_CAST(split_part(clean, ':', 1) AS HUGEINT) * 60 + TRY_CAST(split_part(clean, ':', 2) AS HUGEINT) AS value
    FROM cleaned
),
valid_tracks AS (
    SELECT release_id, sequence, duration, CAST(value AS BIGINT) AS seconds FROM parsed
    WHERE shaped AND value <= 9223372036854775807
),
catalogue AS (SELECT id AS release_id, count(*) AS credit_rows FROM enriched GROUP BY id),
runtimes AS (
    SELECT v.release_id, CAST(sum(v.seconds) AS DOUBLE) AS total_duration_seconds
    FROM valid_tracks v WHERE v.release_id IN (SELECT release_id FROM catalogue)
    GROUP BY v.release_id
),
label_lists AS (
    SELECT release_id, list_sort(list(DISTINCT label_name), 'ASC', 'NULLS LAST') AS label_name,
           count(DISTINCT label_name) AS label_count
    FROM release_label GROUP BY release_id
),
full_rows AS (
    SELECT e.*, r.total_duration_seconds AS total_duration_seconds,
           coalesce(l.label_name, []::VARCHAR[]) AS label_name,
           coalesce(l.label_count, 0) AS label_count
    FROM enriched e
    LEFT JOIN runtimes r ON r.release_id = e.id
    LEFT JOIN catalogue k ON k.release_id = e.id
    LEFT JOIN label_lists l ON l.release_id = e.id
)
SELECT artist_id, avg(total_duration_seconds) AS duration_mean,
       median(total_duration_seconds) AS duration_median,
       coalesce(sum(total_duration_seconds), 0.0) AS duration_sum, count(*) AS rows
FROM full_rows GROUP BY artist_id
