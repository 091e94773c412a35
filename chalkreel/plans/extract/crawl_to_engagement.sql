WITH counted AS (
    SELECT channel,
           duration,
           coalesce((item->>'$.statistics.likeCount')::BIGINT, 0) AS likes,
           coalesce((item->>'$.statistics.commentCount')::BIGINT, 0) AS comments
    FROM {{channel_uploads}} JOIN {{educational_videos}} USING (video_id)
    WHERE channel != '' AND duration IS NOT NULL
)
SELECT channel,
       count(*) AS n_videos,
       round(100 * sum(duration) / (60 * count(*))) / 100 AS avg_dur_min,
       round(100 * sum(likes) / count(*)) / 100 AS avg_likes,
       round(100 * sum(comments) / count(*)) / 100 AS avg_comments,
       avg_dur_min / nullif(avg_likes, 0) AS ratio_likes,
       avg_dur_min / nullif(avg_comments, 0) AS ratio_comments
FROM counted
GROUP BY channel
