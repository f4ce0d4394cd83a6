"""Queries over ledger state, catalogs, batches, scans and deployments."""
