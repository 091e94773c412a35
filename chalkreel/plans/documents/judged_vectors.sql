-- The first vector of each id in each field, with what is wrong with it.
WITH texts AS (
    FROM (SELECT id, row_no, COLUMNS('_embedding$') FROM video_vectors)
    UNPIVOT INCLUDE NULLS (text FOR field IN (title_embedding, description_embedding, topic_embedding))
    UNION ALL BY NAME
    SELECT id, row_no, 'comment_embedding' AS field, comment_embedding AS text FROM comment_vectors
),
parsed AS (
    SELECT field, id, text, [try_cast(piece AS DOUBLE) FOR piece IN string_split(trim(text, '[]'), ',')] AS vector
    FROM texts
    QUALIFY row_number() OVER (PARTITION BY field, id ORDER BY row_no) = 1
)
SELECT field, id, vector,
       CASE WHEN text IS NULL THEN 'null_text'
            WHEN len([x FOR x IN vector IF isfinite(x)]) < len(vector) THEN 'unparsable'
            WHEN len(vector) != 384 THEN 'wrong_length'
            WHEN list_min(vector) = 0 AND list_max(vector) = 0 THEN 'zero'
            ELSE 'usable' END AS status
FROM parsed
