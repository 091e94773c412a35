SELECT file_id, pos, r->>'id' AS id,
       (r->>'summary')
           .regexp_replace('This are the title and description.*?\.', '', 'g')
           .regexp_replace('Here you.*?:', '', 'g')
           .replace('(do not take in count urls and social media)', '') AS summary,
       summary IS DISTINCT FROM (r->>'summary') AS changed
FROM {{staged_records}}
WHERE kind = 'summaries'
