SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, s.id)::INT AS rank,
       s.id, score, id_video, text
FROM {{comment_similarities}} s
JOIN videos asked ON asked.id = anchor_video
JOIN videos found ON found.id = id_video AND found.id_channel = asked.id_channel
QUALIFY rank <= 50 AND s.id != anchor_id
