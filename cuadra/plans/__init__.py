"""Reconciliation plans: flow specifications, the date-range job and reporting queries."""
