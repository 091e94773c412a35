-- The score of every comment with a vector for every request that names a stored comment.
WITH comments AS {{comments_with_vectors}}
SELECT request_id, anchor_id, anchor.id_video AS anchor_video, c.id,
       (1 + list_cosine_similarity(coalesce(anchor.vector, query), c.vector)) / 2 AS score, c.id_video, c.text
FROM {{vector_requests}}
JOIN comments anchor ON kind = 'comment' AND anchor.id = anchor_id
JOIN comments c ON c.vector IS NOT NULL AND coalesce(anchor.vector, query) IS NOT NULL
