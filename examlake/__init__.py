"""Spark ingestion, reporting and real-time monitoring for an online multiple-choice exam service."""

__version__ = "0.1.0"
