"""Exact and fuzzy (edit distance) line deduplication using only DataFrame functions."""
