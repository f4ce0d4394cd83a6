"""Bulk label batches: upload filtering, totals and per-place values.

Money totals are exact decimal sums: each price is read as its shortest
decimal text (what the tool printed), multiplied by the quantity, summed in
decimal and rounded once, half away from zero, to cents.  Whole units and
fractions are summed apart, so neither crowds out the other's digits.  Decimal
addition is associative, so the total never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.functions.jsontext import js_number_text

_c = F.col
MONEY = "decimal(20,2)"


def exact_total(quantity, price) -> F.Column:
    """Aggregate: the exact sum of ``quantity * price`` over any quantities, prices with up to 18 decimals.

    NaN and infinite prices have no value.  A total of 1e18 or more, or a price of that
    size, is beyond what the money columns hold and gives null.
    """
    finite = ~F.isnan(price) & (F.abs(price) < float("inf"))
    fits = F.abs(price) < 1e18
    exact = F.when(finite & fits, js_number_text(price)).cast("decimal(36,18)")
    number = quantity.cast("decimal(10,0)")
    units = F.sum(number * F.call_function("div", exact, F.lit(1)).cast("decimal(20,0)"))
    parts = F.sum(number * (exact % F.lit(1)))
    total = units.try_cast("decimal(18,0)") + parts.try_cast("decimal(36,18)")
    return F.when(~F.coalesce(F.bool_or(finite & ~fits), F.lit(False)), total)


def total_value(quantity, price) -> F.Column:
    """Aggregate: the exact total in cents."""
    return F.round(exact_total(quantity, price), 2).try_cast(MONEY)


def batch_manifest(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Batch lines whose upload succeeded, with content id and gateway URL.

    A batch without any receipt ran with uploads off: all its lines stay, with
    null ``cid``.  Otherwise a line stays only with a receipt holding a cid;
    when several differ, the least is taken.
    """
    per_line = receipts.groupBy("batch_id", "item_id").agg(F.min("cid").alias("cid"))
    uploading = receipts.select("batch_id").distinct().withColumn("uploads", F.lit(True))
    joined = lines.join(per_line, ["batch_id", "item_id"], "left").join(uploading, "batch_id", "left")
    kept = joined.filter(_c("uploads").isNull() | _c("cid").isNotNull())
    return kept.select(
        "batch_id", "idx", "item_id", "item_name", "quantity", "price_per_item", "dispatched_at", "dispatch_place",
        F.when(_c("uploads").isNotNull(), _c("cid")).alias("cid"),
        F.when(_c("uploads").isNotNull(), F.concat(F.lit(K.IPFS_GATEWAY), _c("cid"))).alias("url"),
    )


def batch_totals(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        total_value(_c("quantity"), _c("price_per_item")).alias("total_value"),
    )


def batch_summary(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    batches = lines.select("batch_id").distinct()
    out = batches.join(batch_totals(manifest), "batch_id", "left")
    return out.select(
        "batch_id",
        F.coalesce(_c("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        "total_value",
        _c("total_value").cast("string").alias("total_text"),
    )


def batch_value_by_place(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("dispatch_place").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("batch_id").alias("batches"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        total_value(_c("quantity"), _c("price_per_item")).alias("total_value"),
    )


def report_rows(manifest: DataFrame) -> DataFrame:
    """Manifest lines under the report's field names."""
    return manifest.select(
        "batch_id", "idx", _c("item_id").alias("itemId"), _c("item_name").alias("itemName"), "quantity",
        _c("price_per_item").alias("pricePerItem"), _c("dispatched_at").alias("dispatchedAt"),
        _c("dispatch_place").alias("dispatchPlace"), _c("cid").alias("ipfsCid"),
    )


# Reference SQL (DuckDB) for the manifest and per-place values; prices are read as
# their shortest decimal text, which is how DuckDB prints a double.
BATCH_MANIFEST_SQL = """
WITH per_line AS (SELECT batch_id, item_id, min(cid) AS cid FROM upload_receipts GROUP BY 1, 2),
     uploading AS (SELECT DISTINCT batch_id FROM upload_receipts)
SELECT l.batch_id, l.idx, l.item_id, l.item_name, l.quantity, l.price_per_item, l.dispatched_at, l.dispatch_place,
       CASE WHEN u.batch_id IS NOT NULL THEN p.cid END AS cid,
       CASE WHEN u.batch_id IS NOT NULL THEN 'https://ipfs.io/ipfs/' || p.cid END AS url
FROM batch_lines l
LEFT JOIN per_line p ON p.batch_id = l.batch_id AND p.item_id = l.item_id
LEFT JOIN uploading u ON u.batch_id = l.batch_id
WHERE u.batch_id IS NULL OR p.cid IS NOT NULL
"""

BATCH_VALUE_BY_PLACE_SQL = f"""
WITH m AS ({BATCH_MANIFEST_SQL})
SELECT dispatch_place, count(*) AS lines, count(DISTINCT batch_id) AS batches, sum(quantity)::BIGINT AS quantity,
       round(sum(quantity::DECIMAL(12,0) * CAST(CAST(price_per_item AS VARCHAR) AS DECIMAL(24,8))), 2)::DECIMAL(20,2) AS total_value
FROM m GROUP BY dispatch_place
"""

BATCH_TOTALS_SQL = f"""
WITH m AS ({BATCH_MANIFEST_SQL})
SELECT batch_id, count(*) AS item_count,
       round(sum(quantity::DECIMAL(12,0) * CAST(CAST(price_per_item AS VARCHAR) AS DECIMAL(24,8))), 2)::DECIMAL(20,2) AS total_value
FROM m GROUP BY batch_id
"""

BATCH_SUMMARY_SQL = f"""
WITH t AS ({BATCH_TOTALS_SQL})
SELECT b.batch_id, coalesce(t.item_count, 0) AS item_count, t.total_value, CAST(t.total_value AS VARCHAR) AS total_text
FROM (SELECT DISTINCT batch_id FROM batch_lines) b LEFT JOIN t ON t.batch_id = b.batch_id
"""

BATCH_REPORT_SQL = f"""
SELECT batch_id, idx, item_id AS itemId, item_name AS itemName, quantity, price_per_item AS pricePerItem,
       dispatched_at AS dispatchedAt, dispatch_place AS dispatchPlace, cid AS ipfsCid
FROM ({BATCH_MANIFEST_SQL})
"""


# Dispatch places the bulk tool rotates through, in its order.
BULK_PLACES = ("New York", "San Francisco", "Chicago", "Miami", "Seattle")


def batch_prefix(batch_id) -> F.Column:
    """The id prefix in a report name ``batch_<prefix>_<ISO time, : and . as ->``."""
    return F.regexp_extract(batch_id, r"^batch_(.*)_\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d{3}Z$", 1)


def line_fields(prefix, i) -> dict[str, F.Column]:
    """The fields the bulk tool derives from a line's 1-based number ``i``."""
    places = F.array(*[F.lit(p) for p in BULK_PLACES])
    return {
        "item_id": F.concat(prefix, F.format_string("%04d", i)),
        "item_name": F.concat(F.lit("Product "), F.char(F.lit(65) + F.pmod(i, F.lit(26))), (F.floor(i / 26) + 1).cast("string")),
        "dispatch_place": F.element_at(places, (F.pmod(i, F.lit(5)) + 1).cast("int")),
    }


def generate_batch(spark, prefix: str, count: int, now_ms: int, seed: int = 0) -> DataFrame:
    """A bulk batch of ``count`` lines as the bulk tool makes them, from a seed.

    Quantities (1-10) and prices (0-999.99, two decimals) come from a hash of
    the seed and the line number, so they do not depend on partitioning.
    """
    from custodian.functions.timetext import iso_text

    i = F.col("id")
    f = line_fields(F.lit(prefix), i)
    now_text = iso_text(F.timestamp_millis(F.lit(now_ms)))
    return spark.range(1, count + 1).select(
        F.concat(F.lit("batch_" + prefix + "_"), F.translate(now_text, ":.", "--")).alias("batch_id"),
        i.alias("idx"),
        f["item_id"].alias("item_id"),
        f["item_name"].alias("item_name"),
        (F.pmod(F.xxhash64(F.lit(seed), i, F.lit("quantity")), F.lit(10)) + 1).cast("int").alias("quantity"),
        (F.pmod(F.xxhash64(F.lit(seed), i, F.lit("price")), F.lit(100000)) / 100.0).alias("price_per_item"),
        iso_text(F.timestamp_millis(F.lit(now_ms) + i * 86_400_000)).alias("dispatched_at"),
        f["dispatch_place"].alias("dispatch_place"),
    )


def batch_line_check(lines: DataFrame) -> DataFrame:
    """Every stored batch line checked against what the bulk tool derives from its number.

    The id, product name and place follow from the batch prefix and ``idx``;
    quantity must lie in 1-10 and the price in 0-1000 with at most two decimals.
    """
    f = line_fields(batch_prefix(_c("batch_id")), _c("idx"))
    cents_exact = (F.round(_c("price_per_item") * 100) / 100) == _c("price_per_item")
    checks = {
        "id_ok": _c("item_id") == f["item_id"],
        "name_ok": _c("item_name") == f["item_name"],
        "place_ok": _c("dispatch_place") == f["dispatch_place"],
        "quantity_ok": _c("quantity").between(1, 10),
        "price_ok": (_c("price_per_item") >= 0) & (_c("price_per_item") < 1000) & cents_exact,
    }
    out = lines.select("batch_id", "idx", "item_id", f["item_id"].alias("expected_item_id"), *[v.alias(k) for k, v in checks.items()])
    ok = F.lit(True)
    for k in checks:
        ok = ok & F.coalesce(F.col(k), F.lit(False))
    return out.withColumn("ok", ok)


BATCH_LINE_CHECK_SQL = r"""
WITH f AS (
  SELECT *, regexp_extract(batch_id, '^batch_(.*)_\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d{3}Z$', 1) AS prefix FROM batch_lines
), e AS (
  SELECT *, prefix || printf('%04d', idx) AS expected_item_id,
         'Product ' || chr((65 + idx % 26)::INTEGER) || (idx // 26 + 1)::VARCHAR AS expected_name,
         ['New York', 'San Francisco', 'Chicago', 'Miami', 'Seattle'][(idx % 5 + 1)::INTEGER] AS expected_place
  FROM f
), c AS (
  SELECT batch_id, idx, item_id, expected_item_id,
         item_id = expected_item_id AS id_ok, item_name = expected_name AS name_ok,
         dispatch_place = expected_place AS place_ok, quantity BETWEEN 1 AND 10 AS quantity_ok,
         price_per_item >= 0 AND price_per_item < 1000 AND round(price_per_item * 100) / 100 = price_per_item AS price_ok
  FROM e
)
SELECT *, coalesce(id_ok, false) AND coalesce(name_ok, false) AND coalesce(place_ok, false)
          AND coalesce(quantity_ok, false) AND coalesce(price_ok, false) AS ok
FROM c
"""
