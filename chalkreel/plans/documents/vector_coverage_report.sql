WITH expected AS (
    SELECT id, unnest(['title_embedding', 'description_embedding', 'topic_embedding']) AS field FROM videos
    UNION ALL SELECT id, 'comment_embedding' FROM video_comments
)
SELECT field, coalesce(v.status, 'no_row') AS status, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY field) AS share
FROM expected LEFT JOIN {{judged_vectors}} v USING (id, field)
GROUP BY field, v.status
