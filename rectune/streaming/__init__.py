"""Structured Streaming jobs over the spend update feed and arriving export files."""
