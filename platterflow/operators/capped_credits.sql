SELECT release_id, artist_id, artists_in_album FROM (
    SELECT release_id, artist_id, count(*) OVER (PARTITION BY release_id) AS artists_in_album FROM release_artist
) WHERE artists_in_album <= 3
