"""Search analytics: reports on the vocabulary, the query log and result quality."""
