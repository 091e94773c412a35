SELECT id, id_video, text, published_at, coalesce(like_count, 0) AS like_count, sentiment_score,
       sqrt(list_inner_product(vector, vector)) AS vector_norm, vector[1] AS vector_first
FROM {{comments_with_vectors}}
