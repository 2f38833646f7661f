"""Ingestion, deduplication, anomaly detection and health reports for sensor fleets."""

__version__ = "0.1.0"
