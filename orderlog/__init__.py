"""Ingestion, auditing and analytics for a restaurant chain's order events on Apache Spark."""
