WITH incoming AS (
    SELECT coalesce(text, '') AS text, count(DISTINCT id) AS n_new,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM comment_feed ANTI JOIN video_comments USING (id)
    WHERE id != ''
    GROUP BY 1
)
SELECT text, n_new, coalesce(copies, 0) AS n_stored, first_received, last_received
FROM incoming LEFT JOIN (SELECT text, count(*) AS copies FROM video_comments GROUP BY text) USING (text)
WHERE n_new + n_stored >= 2
