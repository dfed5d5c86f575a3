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
)
SELECT v.release_id,
       list_sort(list(struct_pack(duration := v.duration, uri := v.title, title := v.uri))) AS release_video_info
FROM release_video v JOIN enriched e ON e.id = v.release_id
GROUP BY v.release_id
