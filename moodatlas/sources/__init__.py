"""Readers and writers: input tables, collector files, result stores and databases."""
