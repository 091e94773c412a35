WITH keyword AS {{search_videos_text}}, meaning AS {{knn_videos_by_title}}
SELECT request_id, id, keyword.rank AS keyword_rank, meaning.rank AS vector_rank
FROM keyword FULL JOIN meaning USING (request_id, id)
