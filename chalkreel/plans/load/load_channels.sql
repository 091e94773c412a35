WITH incoming AS (
    SELECT * EXCLUDE (file_id, pos, accepted)
    FROM {{screened_channels}}
    WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, pos DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM channels), 'updated', 'inserted') AS outcome FROM incoming
UNION ALL
SELECT *, 'kept' FROM channels ANTI JOIN incoming USING (id)
