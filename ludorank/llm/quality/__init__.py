"""Document quality scoring using gradient-boosted trees over text statistics."""
