SELECT * FROM release_artist WHERE extra = 0 AND position = 1 AND artist_id <> 194
