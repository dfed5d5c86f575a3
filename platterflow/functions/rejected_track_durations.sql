WITH cleaned AS (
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
)
SELECT release_id, sequence, duration,
       CASE WHEN duration IS NULL THEN 'null'
            WHEN clean = '' THEN 'empty'
            WHEN NOT shaped THEN 'malformed'
            ELSE 'overflow' END AS reason
FROM parsed
WHERE duration IS NULL OR NOT shaped OR value IS NULL OR value > 9223372036854775807
