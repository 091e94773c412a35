WITH facts AS (FROM {{typed_facts}} WHERE class = 'video')
SELECT DISTINCT s AS video, title, channel, category, views, likes, n_comments
FROM (SELECT s, o AS title FROM facts WHERE p = 'P1476' AND NOT o_is_iri)
JOIN (SELECT s, o AS channel FROM facts WHERE p = 'P123' AND o_is_iri) USING (s)
LEFT JOIN (SELECT s, o AS category FROM facts WHERE p = 'P910' AND o_is_iri) USING (s)
LEFT JOIN (SELECT s, number AS views FROM facts WHERE p = 'P5436' AND number IS NOT NULL) USING (s)
LEFT JOIN (SELECT s, number AS likes FROM facts WHERE p = 'P10649' AND number IS NOT NULL) USING (s)
LEFT JOIN (SELECT s, number AS n_comments FROM facts WHERE p = 'P10651' AND number IS NOT NULL) USING (s)
