"""Intermediate tables in the shared checkpoint folder, which lost executors can't take along."""

from cuadra.session import stored

__all__ = ["stored"]
