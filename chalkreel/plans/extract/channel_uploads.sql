-- Each channel with each video on its uploads playlist.
WITH pages AS {{current_pages}}
SELECT DISTINCT c.request_key AS id_channel,
       c.items[1]->>'$.snippet.title' AS channel,
       entry->>'$.contentDetails.videoId' AS video_id
FROM pages c
JOIN (SELECT request_key, unnest(items) AS entry FROM pages WHERE endpoint = 'playlist_items') p
  ON p.request_key = (c.items[1]->>'$.contentDetails.relatedPlaylists.uploads')
WHERE c.endpoint = 'channels'
