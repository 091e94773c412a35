WITH entries AS (
    SELECT r->>'$' AS id, row_number() OVER (ORDER BY file_id, pos) - 1 AS overall
    FROM {{staged_records}}
    WHERE kind = 'allow_list'
)
SELECT id AS id_video, pos, title_raw,
       (SELECT count(*) FROM video_comments c WHERE c.id_video = videos.id) AS n_comments
FROM videos JOIN (SELECT id, min(overall) AS pos FROM entries GROUP BY id) USING (id)
