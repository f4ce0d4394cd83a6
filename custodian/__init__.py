"""Chain-of-custody analytics on Spark.

The package replays item-tracking ledgers (permission changes, item
registrations and status updates) as DataFrame jobs, rebuilds each item's
custody history, and answers status, history and registration questions for
whole catalogs at once.  It also fingerprints and verifies item records,
builds label payloads, resolves scanned labels, totals shipment batches and
streams update notifications.

Layout:

* ``functions``  column expressions (JSON text, money text, hashes, times)
* ``sources``    declared schemas, readers and writers of the raw tables
* ``operators``  ledger construction: as-of lookups, chains, rounds, state
* ``plans``      queries over ledger state, catalogs, batches and scans
* ``streaming``  Structured Streaming jobs over the call and log streams
* ``jobs``       entry points taking ``(spark, data_dir)``
"""

__all__ = ["constants"]
