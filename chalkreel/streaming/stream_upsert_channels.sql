SELECT * EXCLUDE (pos)
FROM (
    SELECT id, name, subscriber_count, banner, file_id AS source_file, pos FROM {{screened_channels}} WHERE accepted
    UNION ALL SELECT id, name, subscriber_count, banner, NULL, NULL FROM channels
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC NULLS LAST, pos DESC) = 1
