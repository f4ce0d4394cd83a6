"""Catalog records: flat reads, current versions, fingerprint audit and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions.timetext import parse_iso
from custodian.plans.labels import catalog_fingerprint

_c = F.col
FLAT = ("item_id", "item_hash", "item_name", "quantity", "price_per_item", "dispatch_time", "dispatch_place", "created_at")


def read_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "item_id", "item_hash", *[_c("metadata." + f).alias(f) for f in ("item_name", "quantity", "price_per_item", "dispatch_time", "dispatch_place")],
        "created_at", parse_iso(_c("created_at")).alias("created_ts"),
    )


def catalog_current_records(catalog: DataFrame) -> DataFrame:
    """The latest appended version of every id: greatest parsed ``created_at``, then
    greatest hash, then greatest metadata (nulls and unparsable times rank lowest)."""
    flat = read_catalog(catalog)
    rank = F.struct("created_ts", "item_hash", "item_name", "quantity", "price_per_item", "dispatch_time", "dispatch_place")
    best = F.max_by(F.struct(*FLAT), rank)
    agg = flat.groupBy("item_id").agg(best.alias("r"), F.count(F.lit(1)).alias("versions"))
    return agg.select(*[_c("r." + f).alias(f) for f in FLAT], "versions")


def catalog_fingerprint_audit(catalog: DataFrame) -> DataFrame:
    def m(f):
        return _c("metadata." + f)

    computed = catalog_fingerprint(_c("item_id"), m("item_name"), m("quantity"), m("price_per_item"), m("dispatch_time"), m("dispatch_place"))
    out = catalog.select("item_id", "created_at", _c("item_hash").alias("stored_hash"), computed.alias("computed_hash"))
    verdict = (
        F.when(_c("stored_hash").isNull(), F.lit("missing"))
        .when(F.lower("stored_hash") == _c("computed_hash"), F.lit("ok"))
        .otherwise(F.lit("stale"))
    )
    return out.withColumn("verdict", verdict)


def catalog_registry_reconciliation(catalog: DataFrame, registry: DataFrame, updates: DataFrame) -> DataFrame:
    cat = catalog.groupBy("item_id").agg(F.count(F.lit(1)).alias("catalog_records"))
    current = catalog_current_records(catalog).select(
        "item_id", F.when(_c("item_hash").isNotNull(), F.concat(F.lit("0x"), F.lower("item_hash"))).alias("cat_hash")
    )
    reg = registry.groupBy("item_id").agg(F.count_distinct("ledger").alias("ledgers_registered"))
    upd = updates.groupBy("item_id").agg(F.count_distinct("ledger").alias("ledgers_updated"))
    held = registry.select("item_id", _c("item_hash").alias("cat_hash")).distinct().withColumn("hit", F.lit(True))
    ids = catalog.select("item_id").union(registry.select("item_id")).distinct()
    out = (
        ids.join(cat, "item_id", "left").join(current, "item_id", "left").join(reg, "item_id", "left")
        .join(upd, "item_id", "left").join(held, ["item_id", "cat_hash"], "left")
    )
    return out.select(
        "item_id",
        F.coalesce(_c("catalog_records"), F.lit(0)).cast("bigint").alias("catalog_records"),
        F.coalesce(_c("ledgers_registered"), F.lit(0)).cast("bigint").alias("ledgers_registered"),
        F.coalesce(_c("ledgers_updated"), F.lit(0)).cast("bigint").alias("ledgers_updated"),
        F.when(_c("cat_hash").isNotNull(), _c("hit").isNotNull()).alias("catalog_hash_registered"),
    )


# Reference SQL (DuckDB) for the flat catalog read and the current record per id.
_CREATED_TS_SQL = r"""
  CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}') THEN try_cast(created_at AS DATE)::TIMESTAMPTZ
       WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
       THEN try_cast(replace(replace(created_at, 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) END"""

READ_CATALOG_SQL = f"""
SELECT item_id, item_hash, metadata.item_name AS item_name, metadata.quantity AS quantity,
       metadata.price_per_item AS price_per_item, metadata.dispatch_time AS dispatch_time,
       metadata.dispatch_place AS dispatch_place, created_at, {_CREATED_TS_SQL} AS created_ts
FROM catalog_items
"""

CATALOG_CURRENT_RECORDS_SQL = f"""
WITH f AS ({READ_CATALOG_SQL}),
r AS (
  SELECT *, count(*) OVER (PARTITION BY item_id) AS versions,
         row_number() OVER (PARTITION BY item_id ORDER BY created_ts DESC NULLS LAST, item_hash DESC NULLS LAST,
                            item_name DESC NULLS LAST, quantity DESC NULLS LAST, price_per_item DESC NULLS LAST,
                            dispatch_time DESC NULLS LAST, dispatch_place DESC NULLS LAST) AS rn
  FROM f
)
SELECT item_id, item_hash, item_name, quantity, price_per_item, dispatch_time, dispatch_place, created_at, versions
FROM r WHERE rn = 1
"""


def _replay() -> str:
    from custodian.operators.ledger import LEDGER_REPLAY_SQL

    return LEDGER_REPLAY_SQL


CATALOG_REGISTRY_RECONCILIATION_SQL = _replay() + f"""
, cur AS ({CATALOG_CURRENT_RECORDS_SQL}),
cat AS (SELECT item_id, count(*) AS n FROM catalog_items GROUP BY item_id),
ids AS (SELECT item_id FROM catalog_items UNION SELECT item_id FROM registry)
SELECT i.item_id, coalesce(c.n, 0) AS catalog_records,
       (SELECT count(DISTINCT ledger) FROM registry r WHERE r.item_id = i.item_id) AS ledgers_registered,
       (SELECT count(DISTINCT ledger) FROM updates u WHERE u.item_id = i.item_id) AS ledgers_updated,
       CASE WHEN cur.item_hash IS NOT NULL
            THEN EXISTS (SELECT 1 FROM registry r WHERE r.item_id = i.item_id AND r.item_hash = '0x' || lower(cur.item_hash)) END
         AS catalog_hash_registered
FROM ids i LEFT JOIN cat c ON c.item_id = i.item_id LEFT JOIN cur ON cur.item_id = i.item_id
"""
