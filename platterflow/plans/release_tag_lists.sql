WITH g AS (
    SELECT release_id, list_sort(list(genre), 'ASC', 'NULLS LAST') AS genres FROM release_genre GROUP BY release_id
), s AS (
    SELECT release_id, list_sort(list(style), 'ASC', 'NULLS LAST') AS styles FROM release_style GROUP BY release_id
)
SELECT coalesce(g.release_id, s.release_id) AS release_id,
       coalesce(g.genres, []::VARCHAR[]) AS genres, coalesce(s.styles, []::VARCHAR[]) AS styles
FROM g FULL JOIN s ON g.release_id = s.release_id
