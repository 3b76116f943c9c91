"""cuadra: reconciliation of bank transfer feeds on Apache Spark.

The package reads fixed-width and delimited bank feeds, normalises their ids
and amounts, cancels reversed transactions, pairs the remaining records one to
one across systems and reports matched and unmatched detail with control
totals, all as DataFrame plans over any range of business dates.
"""

__version__ = "0.1.0"
