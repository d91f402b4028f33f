"""Structured Streaming jobs that keep the data lake up to date between full refreshes."""
