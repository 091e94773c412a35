SELECT coalesce(sum(n), 0)::BIGINT AS duplicated_comments, count(*) AS n_groups, max(n) AS max_size, avg(n) AS mean_size
FROM {{duplicate_groups}}
