SELECT id, name, coalesce(language, '') AS language, coalesce(description, '') AS description,
       coalesce(subscriber_count, 0) AS subscriber_count, coalesce(banner, '') AS banner,
       coalesce(category_link, '') AS category_link
FROM channels
