WITH firsts AS (
    SELECT id, title, released, country, master_id FROM releases WHERE master_id = 0
    UNION ALL
    SELECT id, title, released, country, master_id FROM (
        SELECT id, title, released, country, master_id,
               row_number() OVER (PARTITION BY master_id ORDER BY released ASC NULLS FIRST, id) AS rn
        FROM releases WHERE master_id <> 0
    ) WHERE rn = 1
),
ids AS (
    SELECT id AS release_id FROM firsts
    WHERE id IN (
        SELECT release_id FROM release_format
        WHERE contains(lower(descriptions), 'album') OR contains(lower(descriptions), '12"')
           OR contains(lower(descriptions), 'lp'))
),
credits AS (
    SELECT release_id, artist_id FROM release_artist
    WHERE extra = 0 AND position = 1 AND artist_id <> 194
),
sga AS (
    SELECT release_id, s.style, g.genre, a.artist_id
    FROM ids JOIN release_style s USING (release_id) JOIN release_genre g USING (release_id)
    JOIN credits a USING (release_id)
),
counts AS (
    SELECT artist_id, count(*) AS style_genre_count FROM sga
    WHERE style IS NOT NULL AND genre IS NOT NULL AND artist_id IS NOT NULL GROUP BY artist_id
),
ranked AS (
    SELECT style_genre_count, row_number() OVER (ORDER BY style_genre_count) - 1 AS rk, count(*) OVER () AS n
    FROM counts
),
threshold AS (SELECT style_genre_count AS q FROM ranked WHERE rk = floor((n - 1) * 0.99 + 0.5)),
kept_sga AS (
    SELECT * FROM sga WHERE artist_id IN (
        SELECT artist_id FROM counts WHERE style_genre_count < (SELECT q FROM threshold))
),
facts AS (
    SELECT release_id, k.style, k.genre, k.artist_id, l.label_name
    FROM kept_sga k JOIN release_label l USING (release_id)
)
SELECT release_id, style, genre, artist_id, label_name FROM facts
