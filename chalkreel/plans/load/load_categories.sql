WITH incoming AS (
    SELECT r->>'id' AS id, if(json_exists(r, 'title'), r->>'title', '') AS name
    FROM {{staged_records}}
    WHERE kind = 'categories' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, pos DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM categories), 'updated', 'inserted') AS outcome FROM incoming
UNION ALL
SELECT *, 'kept' FROM categories ANTI JOIN incoming USING (id)
