"""Composed plans: the query catalog, the run store, the ledger cycle and maintenance jobs."""
