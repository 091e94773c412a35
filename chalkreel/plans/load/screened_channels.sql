-- Every staged channel entry, and whether it is accepted.
SELECT file_id,
       pos,
       r->>'id' AS id,
       r->>'name' AS name,
       coalesce(r->>'language', '') AS language,
       if(json_exists(r, 'description'), r->>'description', '') AS description,
       (r->>'subscriber_count')::BIGINT AS subscriber_count,
       r->>'banner' AS banner,
       coalesce(nullif(r->>'custom_url', ''), if(json_exists(r, 'handle'), r->>'handle', '')) AS category_link,
       coalesce(id != '' AND name != '' AND banner != '' AND subscriber_count IS NOT NULL, false) AS accepted
FROM {{staged_records}}
WHERE kind = 'channels'
