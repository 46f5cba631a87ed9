"""Word-level and byte-level removal of repeated passages."""
