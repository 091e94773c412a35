SELECT request_id, c.id AS comment_id, if(c.id_video = id_similar, 'similar', 'original') AS role, c.id_video,
       sqrt(list_inner_product(vector, vector)) AS vector_norm
FROM {{nearest_listed_video}} pair
JOIN {{comments_with_vectors}} c ON c.id_video IN (pair.id_video, id_similar) AND vector IS NOT NULL
WINDOW both_sides AS (PARTITION BY request_id)
QUALIFY count(*) FILTER (role = 'original') OVER both_sides >= 10
    AND count(*) FILTER (role = 'similar') OVER both_sides >= 10
