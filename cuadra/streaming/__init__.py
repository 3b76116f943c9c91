"""Continuous ingestion and reconciliation of landed feed files."""
