WITH recent AS (
    SELECT v.*
    FROM videos v JOIN channels c ON c.id = id_channel
    WHERE published_at >= TIMESTAMP '2020-01-01' AND subscriber_count >= 10000
),
discussion AS (
    SELECT id_category AS discussed, count(*) AS comments, avg(sentiment_score) AS avg_sentiment
    FROM recent JOIN video_comments ON id_video = recent.id
    GROUP BY id_category
)
SELECT id_category, name AS category_name, count(DISTINCT id_channel) AS n_channels, count(*) AS n_videos,
       sum(coalesce(view_count, 0))::BIGINT AS total_views, coalesce(comments, 0) AS n_comments, avg_sentiment
FROM recent
LEFT JOIN categories ON categories.id = id_category
LEFT JOIN discussion ON discussed IS NOT DISTINCT FROM id_category
GROUP BY ALL
