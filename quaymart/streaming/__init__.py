"""Streaming versions of the ingestion, monthly KPI and scoring jobs."""
