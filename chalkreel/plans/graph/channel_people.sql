-- Each channel name with its entities and their creators, and each one's English labels or a null.
WITH kb AS (FROM {{short_triples}} WHERE graph = 'kb'),
named AS (FROM {{channel_entities}} WHERE channel_name IS NOT NULL),
people AS (
    SELECT channel_name, entity AS subject FROM named
    UNION SELECT channel_name, link FROM named JOIN kb ON s = entity AND p IN ('P175', 'P371', 'P170')
)
SELECT channel_name, subject, english AS person
FROM people LEFT JOIN kb ON s = subject AND p = 'rdfs#label' AND english IS NOT NULL
