"""Exact Jaccard similarity join on the word shingles of documents."""
