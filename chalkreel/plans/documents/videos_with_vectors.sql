-- Every video with its three vectors, each null unless usable.
WITH usable AS (FROM {{judged_vectors}} WHERE status = 'usable' AND field != 'comment_embedding')
SELECT videos.*, title.vector AS title_vector, description.vector AS description_vector, topic.vector AS topic_vector
FROM videos
LEFT JOIN usable title ON title.id = videos.id AND title.field = 'title_embedding'
LEFT JOIN usable description ON description.id = videos.id AND description.field = 'description_embedding'
LEFT JOIN usable topic ON topic.id = videos.id AND topic.field = 'topic_embedding'
