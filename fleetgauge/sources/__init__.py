"""Data sources and sinks: input tables, output tables, logs and scratch storage."""
