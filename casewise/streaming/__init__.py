"""Structured Streaming jobs that keep the current case table and outcome counts up to date."""
