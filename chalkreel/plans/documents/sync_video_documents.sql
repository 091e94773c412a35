SELECT id, title_raw, coalesce(duration, 0) AS duration_seconds, topic, published_at,
       coalesce(view_count, 0) AS view_count, coalesce(like_count, 0) AS like_count,
       coalesce(language, '') AS language, coalesce(description, '') AS description, id_channel,
       sqrt(list_inner_product(title_vector, title_vector)) AS title_norm,
       sqrt(list_inner_product(description_vector, description_vector)) AS description_norm,
       sqrt(list_inner_product(topic_vector, topic_vector)) AS topic_norm
FROM {{videos_with_vectors}}
