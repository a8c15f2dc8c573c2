"""Sinks: partition-scoped writes of stored tables."""
