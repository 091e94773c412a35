SELECT row_number() OVER (ORDER BY id)::INT AS rank, id, vector[1] AS vector_first, vector[-1] AS vector_last,
       sqrt(list_inner_product(vector, vector)) AS vector_norm
FROM {{comments_with_vectors}}
QUALIFY rank <= 100
