WITH RECURSIVE postings AS (SELECT DISTINCT id_video, text FROM video_comments WHERE length(text) > 30),
links AS (
    SELECT a.id_video, b.id_video AS other, text
    FROM postings a JOIN postings b USING (text)
    WHERE a.id_video != b.id_video
),
reach AS (
    SELECT id_video, id_video AS member FROM links
    UNION
    SELECT reach.id_video, other FROM reach JOIN links ON links.id_video = member
)
SELECT *
FROM (SELECT id_video, min(member) AS network_id, count(*) AS n_videos FROM reach GROUP BY id_video)
JOIN (SELECT id_video, count(DISTINCT text) AS shared_texts FROM links GROUP BY id_video) USING (id_video)
