WITH in_graph AS (
    SELECT s[length('http://catalog.example/video_') + 1:] AS id,
           max(number) FILTER (p = 'P5436') AS graph_views,
           count(DISTINCT number) FILTER (p = 'P5436') AS numbers
    FROM {{typed_facts}}
    WHERE class = 'video' AND starts_with(s, 'http://catalog.example/video_')
    GROUP BY ALL
)
SELECT id,
       CASE WHEN in_graph.id IS NULL THEN 'table_only'
            WHEN videos.id IS NULL THEN 'graph_only'
            WHEN numbers > 1 THEN 'conflicting'
            WHEN view_count IS NOT DISTINCT FROM graph_views THEN 'same'
            ELSE 'different' END AS status,
       view_count AS table_views, graph_views, coalesce(numbers, 0) AS graph_values
FROM videos FULL JOIN in_graph USING (id)
