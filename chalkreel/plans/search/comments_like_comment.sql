SELECT * EXCLUDE (kind) FROM {{comments_like_seeds}} WHERE kind = 'comment'
