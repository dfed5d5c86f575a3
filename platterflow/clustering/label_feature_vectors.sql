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
),
credits AS (
    SELECT release_id, artist_id FROM release_artist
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
kept_sga AS (SELECT * FROM sga),
facts AS (
    SELECT release_id, k.style, k.genre, k.artist_id, l.label_name
    FROM kept_sga k JOIN release_label l USING (release_id)
),
real_labels AS (
    SELECT DISTINCT release_id, label_name FROM facts
    WHERE label_name IS NOT NULL AND NOT starts_with(label_name, 'Not On Label')
),
frequent AS (
    SELECT label_name, count(*) AS releases FROM real_labels GROUP BY label_name HAVING count(*) > 10
),
profiles AS (
    SELECT release_id, min(style) AS style, min(genre) AS genre, min(label_name) AS label_name,
           list_sort(list(DISTINCT artist_id), 'ASC', 'NULLS LAST') AS artists
    FROM facts WHERE label_name IN (SELECT label_name FROM frequent)
    GROUP BY release_id
),
label_counts AS (SELECT label_name, style, genre, count(*) AS count FROM profiles GROUP BY label_name, style, genre),
vectors AS (
    SELECT label_name, style || '|' || genre AS feature, sum(count) AS value
    FROM label_counts GROUP BY label_name, style || '|' || genre
)
SELECT label_name, feature, value FROM vectors
