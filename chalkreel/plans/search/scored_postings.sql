-- Each posting with its BM25 score and the statistics behind it.
SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / (tokens / n))) AS bm25
FROM (
    SELECT *,
           sum(tf) OVER (PARTITION BY field, id) AS dl,
           count(*) OVER (PARTITION BY field, term) AS df,
           count(DISTINCT id) OVER (PARTITION BY field) AS n,
           sum(tf) OVER (PARTITION BY field) AS tokens
    FROM {{term_postings}}
)
