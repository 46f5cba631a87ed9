"""Exact BM25 search over a sharded inverted index."""
