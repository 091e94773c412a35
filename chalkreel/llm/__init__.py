"""Corpus preparation for language model training: filtering, deduplication, redaction and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as empty, and text is never truncated, regardless of length;
* each input row produces one output row, so duplicate rows and null ids are preserved;
* other columns are ignored regardless of name, or passed through unchanged by operators that return documents;
* empty input produces an empty result with the usual schema.

``jobs`` applies each operator to the tables in a data directory. Nothing outside this package depends on it.
"""
