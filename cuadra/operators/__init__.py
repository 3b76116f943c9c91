"""DataFrame operators of the reconciliation: scope, normalisation, ranking, matching, totals."""
