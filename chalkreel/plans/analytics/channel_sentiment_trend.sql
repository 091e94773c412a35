WITH months AS (
    SELECT id_channel, date_trunc('month', c.published_at)::DATE AS month_start, count(*) AS n,
           avg(sentiment_score) AS avg_sentiment,
           avg((sentiment_score >= 4)::INT) AS positive_share,
           avg((sentiment_score <= 2)::INT) AS negative_share
    FROM video_comments c JOIN videos v ON v.id = id_video
    WHERE c.published_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, previous.avg_sentiment AS previous_avg
FROM months this
LEFT JOIN months previous
  ON previous.id_channel = this.id_channel AND previous.month_start = this.month_start - INTERVAL 1 MONTH
