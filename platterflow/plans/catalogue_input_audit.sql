SELECT 'releases' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM releases)) AS repeated_rows,
       0 AS orphan_rows, 0 AS null_parent_rows
FROM releases
UNION ALL
SELECT 'release_artist' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM release_artist)) AS repeated_rows,
       count(*) FILTER (WHERE t.release_id IS NOT NULL AND t.release_id NOT IN (SELECT id FROM releases)) AS orphan_rows,
       count(*) FILTER (WHERE t.release_id IS NULL) AS null_parent_rows
FROM release_artist t
UNION ALL
SELECT 'release_genre' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM release_genre)) AS repeated_rows,
       count(*) FILTER (WHERE t.release_id IS NOT NULL AND t.release_id NOT IN (SELECT id FROM releases)) AS orphan_rows,
       count(*) FILTER (WHERE t.release_id IS NULL) AS null_parent_rows
FROM release_genre t
UNION ALL
SELECT 'release_style' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM release_style)) AS repeated_rows,
       count(*) FILTER (WHERE t.release_id IS NOT NULL AND t.release_id NOT IN (SELECT id FROM releases)) AS orphan_rows,
       count(*) FILTER (WHERE t.release_id IS NULL) AS null_parent_rows
FROM release_style t
UNION ALL
SELECT 'release_label' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM release_label)) AS repeated_rows,
       count(*) FILTER (WHERE t.release_id IS NOT NULL AND t.release_id NOT IN (SELECT id FROM releases)) AS orphan_rows,
       count(*) FILTER (WHERE t.release_id IS NULL) AS null_parent_rows
FROM release_label t
UNION ALL
SELECT 'release_format' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM release_format)) AS repeated_rows,
       count(*) FILTER (WHERE t.release_id IS NOT NULL AND t.release_id NOT IN (SELECT id FROM releases)) AS orphan_rows,
       count(*) FILTER (WHERE t.release_id IS NULL) AS null_parent_rows
FROM release_format t
UNION ALL
SELECT 'release_track' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM release_track)) AS repeated_rows,
       count(*) FILTER (WHERE t.release_id IS NOT NULL AND t.release_id NOT IN (SELECT id FROM releases)) AS orphan_rows,
       count(*) FILTER (WHERE t.release_id IS NULL) AS null_parent_rows
FROM release_track t
UNION ALL
SELECT 'release_video' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM release_video)) AS repeated_rows,
       count(*) FILTER (WHERE t.release_id IS NOT NULL AND t.release_id NOT IN (SELECT id FROM releases)) AS orphan_rows,
       count(*) FILTER (WHERE t.release_id IS NULL) AS null_parent_rows
FROM release_video t
UNION ALL
SELECT 'artist_url' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM artist_url)) AS repeated_rows,
       count(*) FILTER (WHERE t.artist_id IS NOT NULL AND t.artist_id NOT IN (SELECT id FROM artist)) AS orphan_rows,
       count(*) FILTER (WHERE t.artist_id IS NULL) AS null_parent_rows
FROM artist_url t
