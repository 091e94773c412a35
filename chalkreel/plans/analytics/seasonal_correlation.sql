SELECT name AS channel,
       if(month(published_at) IN (7, 8), 'vacaciones', 'escolar') AS period,
       round(nullif(corr(like_count, comment_count), 'NaN'), 3) AS r_pearson,
       count(*) AS n
FROM videos JOIN channels ON channels.id = id_channel
WHERE like_count IS NOT NULL AND comment_count IS NOT NULL AND published_at IS NOT NULL
GROUP BY ALL
HAVING n >= 5
