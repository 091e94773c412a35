WITH pairs AS (
    SELECT DISTINCT publisher.s, publisher.link, name.o AS channel_name
    FROM {{typed_facts}} publisher
    JOIN {{short_triples}} name ON name.s = publisher.link AND name.p = 'schema#name' AND name.graph = 'local'
    WHERE class = 'video' AND publisher.p = 'P123'
)
SELECT row_number() OVER (ORDER BY count(*) DESC, channel_name)::INT AS rank, channel_name, count(*) AS num_videos
FROM pairs
GROUP BY channel_name
QUALIFY rank <= 10
