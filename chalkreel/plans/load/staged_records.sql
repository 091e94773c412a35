-- Every record of every staged file that is valid JSON.
WITH files AS (
    SELECT file_id, kind, if(json_valid(content), content, NULL)::JSON AS document FROM staged_files
),
lists AS (
    SELECT file_id,
           kind,
           CASE WHEN kind = 'channels' THEN json_extract(document, '$.*')
                WHEN json_type(document) = 'OBJECT' THEN [document]
                ELSE json_extract(document, '$[*]') END AS records
    FROM files
)
SELECT file_id, kind, (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS r FROM lists
