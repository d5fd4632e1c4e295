"""Models trained on the pages: latent spaces, topics, term vectors, categories and a ranking function.

All per-term and per-page data stays in Spark tables, so no model limits the vocabulary size.
"""
