WITH firsts AS (
    SELECT id, title, released, country, master_id FROM releases WHERE master_id = 0
    UNION ALL
    SELECT id, title, released, country, master_id FROM (
        SELECT id, title, released, country, master_id,
               row_number() OVER (PARTITION BY master_id ORDER BY released ASC NULLS FIRST, id) AS rn
        FROM releases WHERE master_id <> 0
    ) WHERE rn = 1
),
decades AS (
    SELECT id, CASE WHEN regexp_full_match(substr(released, 1, 4), '[0-9]{4}')
                    THEN CAST(substr(released, 1, 4) AS INTEGER) // 10 * 10 END AS decade
    FROM firsts
),
per_decade AS (SELECT decade, count(*) AS n FROM decades GROUP BY decade),
media AS (SELECT DISTINCT release_id AS id, name AS medium FROM release_format)
SELECT d.decade, m.medium, count(*) AS releases, count(*) / any_value(p.n) AS share
FROM decades d JOIN media m USING (id) JOIN per_decade p ON p.decade IS NOT DISTINCT FROM d.decade
GROUP BY d.decade, m.medium
