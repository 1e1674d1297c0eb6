"""Whole jobs: read tables from a folder, return a DataFrame (and write outputs where asked)."""
