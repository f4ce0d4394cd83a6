"""Ledger construction: as-of lookups, chain following, registration rounds, state."""
