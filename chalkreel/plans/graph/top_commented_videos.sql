WITH facts AS (FROM {{typed_facts}} WHERE class = 'video'),
combinations AS (
    SELECT DISTINCT title.s AS video, title.o AS title, comments.number AS n_comments, name.o AS channel_name
    FROM facts title
    JOIN facts comments ON comments.s = title.s AND comments.p = 'P10651' AND comments.number IS NOT NULL
    JOIN facts publisher ON publisher.s = title.s AND publisher.p = 'P123'
    JOIN {{short_triples}} name ON name.s = publisher.link AND name.p = 'schema#name' AND name.graph = 'local'
    WHERE title.p = 'P1476'
)
SELECT row_number() OVER (ORDER BY n_comments DESC, video, title, channel_name)::INT AS rank, *
FROM combinations
QUALIFY rank <= 20
