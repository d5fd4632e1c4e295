"""DataFrame transformations for indexing, retrieval, clustering, presentation and reporting.

Pages have the schema `(doc_id, body, ...)` and queries `(query_id, query_text)`. Ids are unique in both.
"""
