SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id)::INT AS rank,
       id, score, id_video, text
FROM {{comment_similarities}}
QUALIFY rank <= 50 AND id != anchor_id
