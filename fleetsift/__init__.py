"""Enrichment, streaming filters and threat hunting for endpoint telemetry on Apache Spark."""

__version__ = "0.1.0"
