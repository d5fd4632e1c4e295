"""Structured Streaming jobs for incoming crawl files, page changes and search requests.

Events can arrive arbitrarily late or more than once, and a watermark must not drop them. State is kept in
persisted tables instead, and each micro-batch is committed to them exactly once, keyed by its batch ID.
"""
