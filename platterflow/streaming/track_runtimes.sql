WITH cleaned AS (
    SELECT release_id,
           regexp_replace(duration, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', '', 'g') AS clean
    FROM release_track
),
parsed AS (
    SELECT release_id,
           regexp_full_match(coalesce(clean, ''), '[0-9]+:[0-9]+') AS shaped,
           TRY_CAST(split_part(clean, ':', 1) AS HUGEINT) * 60 + TRY_CAST(split_part(clean, ':', 2) AS HUGEINT) AS value
    FROM cleaned
)
SELECT release_id, CAST(sum(value) AS DOUBLE) AS total_duration_seconds
FROM parsed WHERE shaped AND value <= 9223372036854775807
GROUP BY release_id
