SELECT row_number() OVER (ORDER BY n DESC, text)::INT AS rank, text,
       if(length(text) > 30, left(text, 30) || '...', text) AS label, n
FROM {{duplicate_groups}}
QUALIFY rank <= 15
