-- Without an earlier index. The index holds unit vectors in steps of 2^-24.
SELECT id, id_video, 'added' AS change, list_sum([round(abs(x) / norm * 2 ^ 24) FOR x IN vector]) / 2 ^ 24 AS unit_sum
FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM {{comments_with_vectors}} WHERE vector IS NOT NULL)
