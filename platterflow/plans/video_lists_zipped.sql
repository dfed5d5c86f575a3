SELECT release_id,
       list_sort(list(struct_pack(duration := duration, uri := uri, title := title))) AS release_video_info
FROM release_video GROUP BY release_id
