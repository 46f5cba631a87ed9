"""Readers and writers: input tables, stored tables, models, files and SQL databases."""
