"""Sinks: staged and result tables with per-date replacement, CSV reports and roll-ups."""
