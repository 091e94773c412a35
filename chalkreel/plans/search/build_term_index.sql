SELECT field, term, df AS doc_freq, sum(tf)::BIGINT AS total_freq, max(tf) AS max_freq, n AS field_docs,
       tokens / n AS avg_length
FROM {{scored_postings}}
GROUP BY ALL
