"""Structured Streaming jobs, for live sources and for replays of stored tables."""
