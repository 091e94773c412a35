SELECT * EXCLUDE (kind) FROM {{channel_neighbours}} WHERE kind = 'video'
