-- Every request with its vector as "query", which is null unless usable.
SELECT *,
       CASE WHEN len(query_vector) = 384
             AND len([x FOR x IN query_vector IF isfinite(x)]) = 384
             AND len([x FOR x IN query_vector IF x != 0]) > 0
            THEN query_vector::DOUBLE[] END AS query
FROM search_requests
