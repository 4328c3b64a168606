"""Structured Streaming forms of the jobs, driven by files as they land."""
