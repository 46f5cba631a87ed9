"""Detect licence notices in text using only DataFrame functions."""
