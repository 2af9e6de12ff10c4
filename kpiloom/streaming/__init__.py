"""Structured Streaming jobs that keep quality counts and KPIs current as exports arrive."""
