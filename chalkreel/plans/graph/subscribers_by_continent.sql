WITH audiences AS (
    SELECT s AS channel, max(number) AS subscribers
    FROM {{typed_facts}}
    WHERE class = 'channel' AND p = 'P3744' AND number IS NOT NULL
    GROUP BY s
)
SELECT continent_group, count(*) AS num_channels, sum(subscribers)::BIGINT AS total_subscribers
FROM {{channel_continents}} JOIN audiences USING (channel)
GROUP BY continent_group
