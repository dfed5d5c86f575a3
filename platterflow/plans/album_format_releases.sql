SELECT DISTINCT release_id FROM release_format
WHERE contains(lower(descriptions), 'album') OR contains(lower(descriptions), '12"')
   OR contains(lower(descriptions), 'lp')
