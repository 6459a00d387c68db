"""Structured Streaming jobs that keep staged tables, facts and counters current."""
