SELECT id, text, row_number() OVER (PARTITION BY text ORDER BY id)::INT AS example_no, id_video, published_at,
       like_count, copies AS n
FROM {{duplicate_comments}}
QUALIFY example_no <= 5
