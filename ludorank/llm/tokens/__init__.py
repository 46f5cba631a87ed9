"""Tokenization, detokenization and token ID storage."""
