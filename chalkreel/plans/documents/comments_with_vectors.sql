-- Every comment with its vector, which is null unless usable.
SELECT c.*, vector
FROM video_comments c
LEFT JOIN {{judged_vectors}} v ON v.id = c.id AND field = 'comment_embedding' AND status = 'usable'
