"""Readers for the input tables and for raw export files."""
