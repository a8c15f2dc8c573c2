"""Structured Streaming jobs that keep bronze, silver, gold and a quarantine monitor current."""
