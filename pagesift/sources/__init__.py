"""Readers and writers for input tables, crawl files, index files, result lines and materialized tables."""
