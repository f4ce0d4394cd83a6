"""The raw call log: normalizing, validating, de-duplicating and writing clean calls.

A call is identified by ``(ledger, seq)``.  The log holds exact copies and
re-deliveries (same call, later ``ingested_at``); both collapse to one row that
keeps the earliest arrival.  Address and hex text is lower-cased because its
case carries no meaning; item ids and notes are kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.functions.hexcodes import is_address, is_hash
from custodian.sources.tables import brought_together, read_optional, read_table

_PAYLOAD = ("ts", "sender", "method", "item_id", "item_hash", "status", "note", "target", "allowed")
CLEAN_COLUMNS = ("ledger", "seq") + _PAYLOAD + ("ingested_at",)


def normalized(raw: DataFrame) -> DataFrame:
    """Lower-case the address and hex columns; leave text columns as typed."""
    return raw.select(
        F.lower("ledger").alias("ledger"),
        "seq",
        "ts",
        F.lower("sender").alias("sender"),
        "method",
        "item_id",
        F.lower("item_hash").alias("item_hash"),
        "status",
        "note",
        F.lower("target").alias("target"),
        "allowed",
        "ingested_at",
    )


def distinct_calls(raw: DataFrame) -> DataFrame:
    """One row per ``(ledger, seq)`` holding the call and its earliest arrival.

    A partial aggregate (``min_by``) collapses copies map-side, so a call that
    was delivered very many times never lands whole on one task.
    """
    payload = F.struct(*[F.col(c) for c in _PAYLOAD])
    return (
        normalized(raw)
        .groupBy("ledger", "seq")
        .agg(F.min("ingested_at").alias("ingested_at"), F.min_by(payload, "ingested_at").alias("p"))
        .select("ledger", "seq", *[F.col("p." + c).alias(c) for c in _PAYLOAD], "ingested_at")
    )


def _missing_argument(method: Column) -> Column:
    c = F.col
    return (
        ((method == K.SET_AUTHORIZED) & (c("target").isNull() | c("allowed").isNull()))
        | ((method == K.TRANSFER_OWNERSHIP) & c("target").isNull())
        | ((method == K.REGISTER_ITEM) & (c("item_id").isNull() | c("item_hash").isNull()))
        | (
            (method == K.UPDATE_ITEM)
            & (c("item_id").isNull() | c("status").isNull() | c("note").isNull())
        )
    )


def problem(df: DataFrame) -> Column:
    """The first validation rule a normalized call breaks, or null for a clean call."""
    method = F.col("method")
    return (
        F.when(~method.isin(*K.METHODS) | method.isNull(), F.lit("unknown method"))
        .when(_missing_argument(method), F.lit("missing argument"))
        .when(F.col("item_hash").isNotNull() & ~is_hash(F.col("item_hash")), F.lit("bad hash"))
        .when(
            ~is_address(F.col("sender")) | (F.col("target").isNotNull() & ~is_address(F.col("target"))),
            F.lit("bad address"),
        )
    )


def classified_calls(raw: DataFrame) -> DataFrame:
    """Distinct calls with a ``reason`` column: null when clean, else the broken rule."""
    calls = distinct_calls(raw)
    return calls.withColumn("reason", problem(calls))


def clean_calls(raw: DataFrame) -> DataFrame:
    """The clean call table: one row per well-formed ``(ledger, seq)``."""
    return classified_calls(raw).filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def malformed_calls(raw: DataFrame) -> DataFrame:
    """One row per malformed ``(ledger, seq)`` with the first rule it breaks."""
    return classified_calls(raw).filter(F.col("reason").isNotNull()).select("ledger", "seq", "method", "reason")


def read_clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_calls(read_table(spark, data_dir, "ledger_calls"))


def merge_into(new_rows: DataFrame, table_path: str, keys: tuple[str, ...], partition_by: str | None = None) -> DataFrame:
    """Append the rows whose key is not yet in the table at ``table_path``.

    Rerunning with the same input, or with files that overlap earlier ones,
    adds nothing.  Earlier rows are never rewritten.  Returns the table as read
    back after the append.
    """
    spark = new_rows.sparkSession
    existing = read_optional(spark, table_path, new_rows.schema)
    fresh = new_rows.join(existing.select(*keys), list(keys), "left_anti")
    if partition_by:
        brought_together(fresh, partition_by).write.mode("append").partitionBy(partition_by).parquet(table_path)
    else:
        fresh.write.mode("append").parquet(table_path)
    return spark.read.schema(new_rows.schema).parquet(table_path).select(*new_rows.columns)


# Reference SQL (DuckDB) for the malformed-call list.
MALFORMED_CALLS_SQL = r"""
WITH d AS (
  SELECT lower(ledger) AS ledger, seq,
         arg_min({'method': method, 'sender': lower(sender), 'item_id': item_id, 'item_hash': lower(item_hash),
                  'status': status, 'note': note, 'target': lower(target), 'allowed': allowed}, ingested_at) AS p
  FROM ledger_calls GROUP BY 1, 2
), r AS (
  SELECT ledger, seq, p.method AS method, CASE
    WHEN p.method IS NULL OR p.method NOT IN ('deploy', 'setAuthorized', 'transferOwnership', 'renounceOwnership',
                                              'registerItem', 'updateItem') THEN 'unknown method'
    WHEN (p.method = 'setAuthorized' AND (p.target IS NULL OR p.allowed IS NULL))
      OR (p.method = 'transferOwnership' AND p.target IS NULL)
      OR (p.method = 'registerItem' AND (p.item_id IS NULL OR p.item_hash IS NULL))
      OR (p.method = 'updateItem' AND (p.item_id IS NULL OR p.status IS NULL OR p.note IS NULL)) THEN 'missing argument'
    WHEN p.item_hash IS NOT NULL AND NOT regexp_full_match(p.item_hash, '0x[0-9a-f]{64}') THEN 'bad hash'
    WHEN NOT regexp_full_match(p.sender, '0x[0-9a-f]{40}')
      OR (p.target IS NOT NULL AND NOT regexp_full_match(p.target, '0x[0-9a-f]{40}')) THEN 'bad address'
  END AS reason
  FROM d
)
SELECT ledger, seq, method, reason FROM r WHERE reason IS NOT NULL
"""

CLEAN_CALLS_SQL = r"""
WITH d AS (
  SELECT lower(ledger) AS ledger, seq, min(ingested_at) AS ingested_at,
         arg_min({'ts': ts, 'method': method, 'sender': lower(sender), 'item_id': item_id, 'item_hash': lower(item_hash),
                  'status': status, 'note': note, 'target': lower(target), 'allowed': allowed}, ingested_at) AS p
  FROM ledger_calls GROUP BY 1, 2
), bad AS (""" + MALFORMED_CALLS_SQL + r""")
SELECT d.ledger, d.seq, p.ts, p.sender, p.method, p.item_id, p.item_hash, p.status, p.note, p.target, p.allowed, d.ingested_at
FROM d ANTI JOIN bad ON bad.ledger = d.ledger AND bad.seq = d.seq
"""


def clean_item_writes(raw: DataFrame) -> DataFrame:
    """``ledger, seq, method, item_id`` of the clean item writes.

    Only whether a note is present matters for validity here, so notes (which
    may be kilobytes long) are blanked before the de-duplication shuffle.
    """
    slim = raw.withColumn("note", F.when(F.col("note").isNotNull(), F.lit("")))
    clean = clean_calls(slim)
    return clean.filter(F.col("method").isin(*K.WRITE_METHODS)).select("ledger", "seq", "method", "item_id")
