SELECT continent_group, category_name, title, channel_name, views
FROM {{top_video_per_channel_category}}
QUALIFY row_number() OVER (
    PARTITION BY continent_group, category_name ORDER BY views DESC, title DESC, channel_name DESC
) = 1
