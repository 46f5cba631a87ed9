"""Top-k search over candidate vectors for each query vector, either exact or at a target recall."""

__all__ = []
