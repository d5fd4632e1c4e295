"""Query-time access to a stored index and its corpus.

The index files and the corpus are the source of truth. The partitioned copies and the corpus directory only
avoid full scans, and each is used only where the source files still match its stored fingerprint.
"""
