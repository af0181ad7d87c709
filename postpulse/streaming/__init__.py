"""Structured Streaming forms of the daily results and the post table."""
