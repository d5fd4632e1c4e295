"""Sparse k-means over TF-IDF vectors, for a batch of queries or for the entire page store.

It differs from standard k-means in three ways. The distance between a page and a centroid is computed
over their shared terms only, and is undefined if they share none. A centroid's weight for a term is
the mean over the members that contain that term. Empty clusters are dropped.
"""
