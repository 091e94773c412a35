WITH v AS {{videos_with_vectors}}, c AS {{comments_with_vectors}}
SELECT request_id, 'video' AS relation, id, title_raw AS text, title_vector IS NOT NULL AS has_vector
FROM search_requests JOIN v ON kind = 'video' AND id = anchor_id
UNION ALL
SELECT request_id, 'channel_video', id, title_raw, title_vector IS NOT NULL
FROM search_requests JOIN v ON kind = 'channel' AND id_channel = anchor_id
UNION ALL
SELECT request_id, 'comment', id, text, vector IS NOT NULL
FROM search_requests JOIN c ON kind = 'comment' AND id = anchor_id
UNION ALL
SELECT request_id, 'video_comment', id, text, vector IS NOT NULL
FROM search_requests JOIN c ON kind = 'video' AND id_video = anchor_id AND text != ''
